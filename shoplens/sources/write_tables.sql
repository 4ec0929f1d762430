-- write_tables: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM customers
UNION ALL
SELECT 'products', CAST(COUNT(*) AS BIGINT) FROM products
UNION ALL
SELECT 'shop_orders', CAST(COUNT(*) AS BIGINT) FROM shop_orders
UNION ALL
SELECT 'order_items', CAST(COUNT(*) AS BIGINT) FROM order_items

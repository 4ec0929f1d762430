-- load_retail_tables: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE signup_date IS NOT NULL AND CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END IS NULL) AS BIGINT) AS bad_dates
FROM customers
UNION ALL
SELECT 'products', CAST(COUNT(*) AS BIGINT), CAST(0 AS BIGINT) FROM products
UNION ALL
SELECT 'shop_orders', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) FILTER (WHERE order_date IS NOT NULL AND CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END IS NULL) AS BIGINT)
FROM shop_orders
UNION ALL
SELECT 'order_items', CAST(COUNT(*) AS BIGINT), CAST(0 AS BIGINT) FROM order_items

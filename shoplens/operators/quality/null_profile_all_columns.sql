-- null_profile_all_columns: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH n AS (
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'full_name' AS column_name, CAST(COUNT(*) FILTER (WHERE full_name IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'city' AS column_name, CAST(COUNT(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'signup_date' AS column_name, CAST(COUNT(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM customers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name' AS column_name, CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM products
UNION ALL
SELECT 'products' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM products
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'status' AS column_name, CAST(COUNT(*) FILTER (WHERE status IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'loaded_at' AS column_name, CAST(COUNT(*) FILTER (WHERE loaded_at IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM shop_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_rows, CAST(COUNT(*) AS BIGINT) AS total_rows FROM order_items
)
SELECT table_name, column_name, null_rows, total_rows, CASE WHEN (total_rows) = 0 OR (total_rows) IS NULL OR (null_rows) IS NULL THEN NULL ELSE CAST(sign(null_rows) * sign(total_rows) * ((2 * abs(null_rows) * 10000 + abs(total_rows)) // (2 * abs(total_rows))) AS DOUBLE) / 100 END AS pct_null FROM n

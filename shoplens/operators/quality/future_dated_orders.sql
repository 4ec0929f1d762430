-- future_dated_orders: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT 'DQ7_FUTURE_DATED_ORDER' AS check_name, 'HIGH' AS severity, order_id, d AS order_date
FROM (SELECT order_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM shop_orders)
WHERE d > DATE '2026-01-01' ORDER BY order_id

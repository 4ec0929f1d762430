-- stream_future_dated_alerts: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT order_id, d AS order_date, CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at
FROM (SELECT order_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d, loaded_at FROM shop_orders)
WHERE d > DATE '2026-01-01'

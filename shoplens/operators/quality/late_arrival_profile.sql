-- late_arrival_profile: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH o AS (
    SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d, loaded_at FROM shop_orders
), l AS (
    SELECT strftime(d, '%Y-%m') AS order_month,
           epoch_us(loaded_at) - CAST(datediff('day', DATE '1970-01-01', d) AS BIGINT) * 86400000000 AS lag
    FROM o WHERE d IS NOT NULL
), m AS (
    SELECT order_month, COUNT(*) AS orders, COUNT(*) FILTER (WHERE lag > 30 * 86400000000) AS late, MAX(lag) AS max_lag
    FROM l GROUP BY 1
)
SELECT order_month, CAST(orders AS BIGINT) AS orders, CAST(late AS BIGINT) AS late_orders,
       CASE WHEN (orders) = 0 OR (orders) IS NULL OR (late) IS NULL THEN NULL ELSE CAST(sign(late) * sign(orders) * ((2 * abs(late) * 10000 + abs(orders)) // (2 * abs(orders))) AS DOUBLE) / 100 END AS pct_late,
       CAST(floor(max_lag / 86400000000.0) AS BIGINT) AS max_lag_days
FROM m ORDER BY order_month

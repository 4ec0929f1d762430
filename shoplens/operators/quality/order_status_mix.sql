-- order_status_mix: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH o AS (
    SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d, status
    FROM shop_orders
), c AS (
    SELECT strftime(d, '%Y-%m') AS order_month, status, COUNT(*) AS orders FROM o WHERE d IS NOT NULL GROUP BY 1, 2
), m AS (
    SELECT *, SUM(orders) OVER (PARTITION BY order_month) AS total FROM c
)
SELECT order_month, status, CAST(orders AS BIGINT) AS orders,
       CAST((2 * orders * 10000 + total) // (2 * total) AS DOUBLE) / 100 AS pct_of_month
FROM m ORDER BY order_month, status

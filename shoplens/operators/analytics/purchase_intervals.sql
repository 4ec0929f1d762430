-- purchase_intervals: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH o AS (
    SELECT DISTINCT customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
    FROM shop_orders WHERE status = 'Completed' AND customer_id IS NOT NULL
), g AS (
    SELECT customer_id, d, LAG(d) OVER (PARTITION BY customer_id ORDER BY d) AS pd
    FROM o WHERE d IS NOT NULL
), s AS (
    SELECT customer_id, SUM(datediff('day', pd, d)) AS span, COUNT(*) AS gaps
    FROM g WHERE pd IS NOT NULL GROUP BY customer_id HAVING COUNT(*) >= 3
)
SELECT customer_id, CAST((20 * span + gaps) // (2 * gaps) AS DOUBLE) / 10 AS avg_days_between_orders,
       CAST(gaps AS BIGINT) AS repeat_order_count
FROM s ORDER BY avg_days_between_orders, customer_id
LIMIT 15

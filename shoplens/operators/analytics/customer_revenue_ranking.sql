-- customer_revenue_ranking: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH cr AS (
    SELECT c.customer_id, TRIM(c.full_name, ' ') AS customer_name,
           ROUND(SUM(i.quantity * i.unit_price), 2) AS lifetime_revenue
    FROM customers c
    JOIN shop_orders o ON o.customer_id = c.customer_id
    JOIN order_items i ON i.order_id = o.order_id
    WHERE o.status = 'Completed' AND i.quantity > 0
    GROUP BY c.customer_id, TRIM(c.full_name, ' ')
), tot AS (
    SELECT SUM(lifetime_revenue) AS total FROM cr
)
SELECT customer_id, customer_name, CAST(lifetime_revenue AS DECIMAL(38,2)) AS lifetime_revenue,
       CAST(RANK() OVER (ORDER BY lifetime_revenue DESC NULLS LAST) AS BIGINT) AS revenue_rank,
       CASE WHEN (CAST((total) * 100 AS HUGEINT)) = 0 OR (CAST((total) * 100 AS HUGEINT)) IS NULL OR (CAST((lifetime_revenue) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((lifetime_revenue) * 100 AS HUGEINT)) * sign(CAST((total) * 100 AS HUGEINT)) * ((2 * abs(CAST((lifetime_revenue) * 100 AS HUGEINT)) * 10000 + abs(CAST((total) * 100 AS HUGEINT))) // (2 * abs(CAST((total) * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS pct_of_total_revenue
FROM cr, tot
ORDER BY revenue_rank, customer_id

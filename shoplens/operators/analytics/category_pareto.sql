-- category_pareto: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH cr AS (
    SELECT p.category, ROUND(SUM(i.quantity * i.unit_price), 2) AS revenue
    FROM order_items i
    JOIN products p ON p.product_id = i.product_id
    JOIN shop_orders o ON o.order_id = i.order_id
    WHERE o.status = 'Completed' AND i.quantity > 0
    GROUP BY p.category
), r AS (
    SELECT category, revenue,
           SUM(revenue) OVER (ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
           SUM(revenue) OVER () AS total
    FROM cr
)
SELECT category, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(running_total AS DECIMAL(38,2)) AS running_total,
       CASE WHEN (CAST((total) * 100 AS HUGEINT)) = 0 OR (CAST((total) * 100 AS HUGEINT)) IS NULL OR (CAST((running_total) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((running_total) * 100 AS HUGEINT)) * sign(CAST((total) * 100 AS HUGEINT)) * ((2 * abs(CAST((running_total) * 100 AS HUGEINT)) * 1000 + abs(CAST((total) * 100 AS HUGEINT))) // (2 * abs(CAST((total) * 100 AS HUGEINT)))) AS DOUBLE) / 10 END AS running_pct_of_total
FROM r ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST

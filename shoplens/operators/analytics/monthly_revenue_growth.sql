-- monthly_revenue_growth: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH o AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM shop_orders WHERE status = 'Completed'
), m AS (
    SELECT strftime(o.d, '%Y-%m') AS month, ROUND(SUM(i.quantity * i.unit_price), 2) AS revenue
    FROM order_items i JOIN o ON o.order_id = i.order_id
    WHERE i.quantity > 0 AND o.d <= DATE '2025-12-31'
    GROUP BY 1
), g AS (
    SELECT month, revenue, LAG(revenue) OVER (ORDER BY month) AS prev FROM m
)
SELECT month, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(prev AS DECIMAL(38,2)) AS prev_month_revenue,
       CASE WHEN (CAST((prev) * 100 AS HUGEINT)) = 0 OR (CAST((prev) * 100 AS HUGEINT)) IS NULL OR (CAST((revenue - prev) * 100 AS HUGEINT)) IS NULL THEN NULL ELSE CAST(sign(CAST((revenue - prev) * 100 AS HUGEINT)) * sign(CAST((prev) * 100 AS HUGEINT)) * ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 10000 + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT)))) AS DOUBLE) / 100 END AS mom_growth_pct
FROM g ORDER BY month

-- analytics_export: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT 'analytics_01' AS name, 'monthly_revenue_growth' AS query, CAST((SELECT COUNT(*) FROM (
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
)) AS BIGINT) AS rows, 'ok' AS status, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'analytics_02' AS name, 'top_customers' AS query, CAST((SELECT COUNT(*) FROM (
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
LIMIT 10
)) AS BIGINT) AS rows, 'ok' AS status, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'analytics_03' AS name, 'cohort_retention' AS query, CAST((SELECT COUNT(*) FROM (
WITH c AS (
    SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS sd FROM customers
), cohorts AS (
    SELECT customer_id, strftime(sd, '%Y-%m') AS cohort_month, year(sd) * 12 + month(sd) AS ci
    FROM c WHERE sd IS NOT NULL
), o AS (
    SELECT customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
    FROM shop_orders WHERE status = 'Completed' AND customer_id IS NOT NULL
), act AS (
    SELECT DISTINCT customer_id, year(d) * 12 + month(d) AS oi FROM o WHERE d IS NOT NULL
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1
), cells AS (
    SELECT k.cohort_month, a.oi - k.ci AS month_number, COUNT(DISTINCT a.customer_id) AS active
    FROM act a JOIN cohorts k ON k.customer_id = a.customer_id
    WHERE a.oi - k.ci BETWEEN 0 AND 6
    GROUP BY 1, 2
)
SELECT cells.cohort_month, CAST(month_number AS INTEGER) AS month_number,
       CAST(active AS BIGINT) AS active_customers, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST((2 * active * 1000 + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10 AS retention_pct
FROM cells JOIN sizes ON sizes.cohort_month = cells.cohort_month
ORDER BY 1, 2
)) AS BIGINT) AS rows, 'ok' AS status, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'analytics_04' AS name, 'category_pareto' AS query, CAST((SELECT COUNT(*) FROM (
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
)) AS BIGINT) AS rows, 'ok' AS status, CAST(NULL AS VARCHAR) AS error
UNION ALL
SELECT 'analytics_05' AS name, 'purchase_intervals' AS query, CAST((SELECT COUNT(*) FROM (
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
)) AS BIGINT) AS rows, 'ok' AS status, CAST(NULL AS VARCHAR) AS error

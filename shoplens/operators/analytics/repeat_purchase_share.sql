-- repeat_purchase_share: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH c AS (
    SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END AS sd FROM customers
), cohorts AS (
    SELECT customer_id, strftime(sd, '%Y-%m') AS cohort_month FROM c WHERE sd IS NOT NULL
), days AS (
    SELECT customer_id, COUNT(DISTINCT d) AS n
    FROM (SELECT customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM shop_orders WHERE status = 'Completed' AND customer_id IS NOT NULL)
    WHERE d IS NOT NULL GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1
), rep AS (
    SELECT k.cohort_month, COUNT(*) AS r FROM days JOIN cohorts k ON k.customer_id = days.customer_id
    WHERE days.n >= 2 GROUP BY 1
)
SELECT s.cohort_month, CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(COALESCE(r, 0) AS BIGINT) AS repeat_customers,
       CAST((2 * COALESCE(r, 0) * 1000 + s.cohort_size) // (2 * s.cohort_size) AS DOUBLE) / 10 AS repeat_pct
FROM sizes s LEFT JOIN rep ON rep.cohort_month = s.cohort_month
ORDER BY 1

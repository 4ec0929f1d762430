-- cohort_retention: the same rows, stated in DuckDB SQL over the raw shop tables.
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

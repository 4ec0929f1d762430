-- monthly_active_customers: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT strftime(d, '%Y-%m') AS month, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM (SELECT customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM shop_orders WHERE status = 'Completed' AND customer_id IS NOT NULL)
WHERE d IS NOT NULL GROUP BY 1 ORDER BY 1

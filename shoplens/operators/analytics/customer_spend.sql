-- customer_spend: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH o AS (
    SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM shop_orders WHERE status = 'Completed'
)
SELECT o.customer_id, CAST(COUNT(*) AS BIGINT) AS order_count,
       CAST(SUM(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS total_spent
FROM order_items i JOIN o ON o.order_id = i.order_id
WHERE o.d BETWEEN DATE '2023-06-01' AND DATE '2023-12-31'
GROUP BY o.customer_id
ORDER BY total_spent DESC NULLS LAST, customer_id NULLS FIRST

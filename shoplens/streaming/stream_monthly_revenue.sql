-- stream_monthly_revenue: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH o AS (
    SELECT order_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM shop_orders WHERE status = 'Completed'
)
SELECT strftime(o.d, '%Y-%m') AS month, CAST(ROUND(SUM(i.quantity * i.unit_price), 2) AS DECIMAL(38,2)) AS revenue
FROM order_items i JOIN o ON o.order_id = i.order_id
WHERE i.quantity > 0 AND o.d <= DATE '2025-12-31'
GROUP BY 1 ORDER BY 1

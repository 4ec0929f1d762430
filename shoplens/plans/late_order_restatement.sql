-- late_order_restatement: both figures of each month from its counted lines.
WITH sold AS (
    SELECT order_id, loaded_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS late, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d,
           quantity * COALESCE(unit_price, 0) AS m
    FROM shop_orders JOIN order_items USING (order_id) WHERE status = 'Completed' AND quantity > 0
)
SELECT STRFTIME(d, '%Y-%m') AS month, CAST(SUM(m) FILTER (NOT late) AS DECIMAL(38,2)) AS published_revenue,
       CAST(SUM(m) AS DECIMAL(38,2)) AS restated_revenue, COUNT(DISTINCT order_id) FILTER (late) AS added_orders
FROM sold WHERE d <= DATE '2025-12-31' GROUP BY 1 HAVING added_orders > 0

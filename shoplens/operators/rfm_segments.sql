-- rfm_segments: each score counts the accounts that do worse, one by one.
WITH sales AS (
    SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d FROM shop_orders
    WHERE status = 'Completed' AND customer_id IN (SELECT customer_id FROM customers)
), money AS (
    SELECT order_id, SUM(quantity * COALESCE(unit_price, 0)) AS m FROM order_items WHERE quantity > 0 GROUP BY order_id
), buyers AS (
    SELECT customer_id, DATE '2026-01-01' - MAX(d) AS recency_days, COUNT(*) AS orders,
           CAST(COALESCE(SUM(m), 0) AS DECIMAL(38,2)) AS revenue
    FROM sales LEFT JOIN money USING (order_id) WHERE d <= DATE '2026-01-01' GROUP BY customer_id
)
SELECT customer_id, recency_days, orders, revenue,
       1 + 5 * (SELECT COUNT(*) FROM buyers w WHERE w.recency_days > b.recency_days) // (SELECT COUNT(*) FROM buyers) AS recency_score,
       1 + 5 * (SELECT COUNT(*) FROM buyers w WHERE w.orders < b.orders) // (SELECT COUNT(*) FROM buyers) AS frequency_score,
       1 + 5 * (SELECT COUNT(*) FROM buyers w WHERE w.revenue < b.revenue) // (SELECT COUNT(*) FROM buyers) AS monetary_score
FROM buyers b

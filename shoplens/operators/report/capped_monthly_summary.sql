-- The monthly summary of the 1,500 earliest lines.
WITH lines AS (
    SELECT CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END AS day, order_id, status, round(quantity * order_items.unit_price, 2) AS worth
    FROM order_items JOIN shop_orders USING (order_id)
    WHERE customer_id IN (SELECT customer_id FROM customers) AND product_id IN (SELECT product_id FROM products)
    ORDER BY CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END NULLS FIRST, order_item_id
    LIMIT 1500
), months AS (
    SELECT strftime(day, '%Y-%m') AS month, coalesce(sum(worth) FILTER (status = 'Completed'), 0) AS revenue,
        count(DISTINCT order_id) FILTER (status = 'Completed') AS orders
    FROM lines WHERE day IS NOT NULL GROUP BY 1
), paired AS (
    SELECT *, lag(revenue) OVER (ORDER BY month) AS before FROM months
)
SELECT month, revenue::DECIMAL(38, 2) AS completed_revenue, orders AS order_count,
    coalesce(round((100 * revenue)::DOUBLE / nullif(orders, 0)) / 100, 0)::DECIMAL(38, 2) AS avg_order_value,
    CASE WHEN before = 0 THEN 0 ELSE round(1e6 * (revenue - before) / before) / 1e6 END AS mom_growth
FROM paired

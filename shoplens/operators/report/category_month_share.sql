-- Each category's part of its month's Completed revenue.
SELECT order_month, category, revenue::DECIMAL(38, 2) AS revenue,
    coalesce(round(1e6 * revenue / nullif(sum(revenue) OVER (PARTITION BY order_month), 0)) / 1e6, 0) AS revenue_share
FROM (
    SELECT strftime(CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END, '%Y-%m') AS order_month, trim(lower(category), ' ') AS category,
        coalesce(sum(round(quantity * order_items.unit_price, 2)), 0) AS revenue, count(DISTINCT order_id) AS order_count
    FROM products JOIN order_items USING (product_id) JOIN shop_orders USING (order_id)
    WHERE status = 'Completed' AND customer_id IN (SELECT customer_id FROM customers)
    GROUP BY 1, 2
    HAVING order_month IS NOT NULL
)

-- Completed revenue per category over lines whose account and product are known.
SELECT trim(lower(category), ' ') AS category, coalesce(sum(round(quantity * order_items.unit_price, 2)), 0)::DECIMAL(38, 2) AS revenue
FROM products JOIN order_items USING (product_id) JOIN shop_orders USING (order_id)
WHERE status = 'Completed' AND customer_id IN (SELECT customer_id FROM customers)
GROUP BY 1

-- Lines of a known product in Completed orders, by the home city of the ordering account.
SELECT trim(lower(city), ' ') AS city, coalesce(sum(round(quantity * order_items.unit_price, 2)), 0)::DECIMAL(38, 2) AS revenue,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM customers JOIN shop_orders USING (customer_id) JOIN order_items USING (order_id)
WHERE status = 'Completed' AND product_id IN (SELECT product_id FROM products)
GROUP BY 1

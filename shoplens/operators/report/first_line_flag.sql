-- A line is its order's first if no surviving line of the order has a smaller id.
SELECT order_item_id, order_id, (order_item_id = min(order_item_id) OVER (PARTITION BY order_id))::INT AS is_first_line_of_order
FROM order_items SEMI JOIN products USING (product_id)
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM customers))

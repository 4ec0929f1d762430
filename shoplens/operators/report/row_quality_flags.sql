-- Faults of each sold line of a known account and product.
SELECT order_item_id, if(quantity < 0, 'FLAG', 'ok') AS negative_quantity, if(coalesce(unit_price, 0) <= 0, 'FLAG', 'ok') AS bad_price
FROM order_items SEMI JOIN products USING (product_id)
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM customers))

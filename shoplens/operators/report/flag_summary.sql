-- How many sold lines of known accounts and products have each fault.
SELECT count(*) FILTER (quantity < 0) AS negative_qty_rows, count(*) FILTER (coalesce(unit_price, 0) <= 0) AS bad_price_rows
FROM order_items SEMI JOIN products USING (product_id)
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM customers))

SELECT 'lines' AS missing, order_id AS row_id, order_id, loaded_at
FROM shop_orders h
WHERE NOT EXISTS (
    FROM line_arrivals l WHERE l.order_id = h.order_id AND l.loaded_at BETWEEN h.loaded_at - INTERVAL 24 HOURS AND h.loaded_at + INTERVAL 24 HOURS)
UNION ALL
SELECT 'header', order_item_id, order_id, loaded_at
FROM line_arrivals l
WHERE NOT EXISTS (
    FROM shop_orders h WHERE l.order_id = h.order_id AND l.loaded_at BETWEEN h.loaded_at - INTERVAL 24 HOURS AND h.loaded_at + INTERVAL 24 HOURS)

-- stream_line_quarantine: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT order_item_id, order_id,
       COALESCE(quantity < 0, false) AS negative_quantity,
       unit_price IS NULL OR unit_price <= 0 AS bad_price
FROM order_items
WHERE quantity < 0 OR unit_price IS NULL OR unit_price <= 0

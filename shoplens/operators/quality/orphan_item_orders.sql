-- orphan_item_orders: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT CAST(COUNT(*) AS BIGINT) AS affected_rows
FROM order_items i LEFT JOIN shop_orders o ON o.order_id = i.order_id WHERE o.order_id IS NULL

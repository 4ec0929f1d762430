-- stream_orphan_orders: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT o.order_id, o.customer_id
FROM shop_orders o LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE c.customer_id IS NULL

-- duplicate_order_lines: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT order_id, product_id, quantity, unit_price, CAST(COUNT(*) AS BIGINT) AS line_count,
       array_to_string(list_sort(list(order_item_id)), ',') AS affected_ids
FROM order_items
GROUP BY order_id, product_id, quantity, unit_price HAVING COUNT(*) > 1

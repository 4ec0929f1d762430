-- price_mismatch_audit: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT 'DQ6_PRICE_MISMATCH' AS check_name, 'MEDIUM' AS severity, i.order_item_id, i.product_id,
       i.unit_price AS charged_price, p.unit_price AS current_catalog_price,
       CAST(abs(i.unit_price - p.unit_price) AS DECIMAL(13,2)) AS price_diff
FROM order_items i JOIN products p ON p.product_id = i.product_id
WHERE p.unit_price IS NOT NULL AND i.unit_price IS NOT NULL AND abs(i.unit_price - p.unit_price) > 0.01
ORDER BY i.order_item_id

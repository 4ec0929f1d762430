-- status_label_variants: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT TRIM(LOWER(status), ' ') AS normalized_value,
       array_to_string(list_sort(list(DISTINCT status)), ',') AS raw_variants,
       CAST(COUNT(DISTINCT status) AS BIGINT) AS variant_count,
       CAST(COUNT(*) FILTER (WHERE status NOT IN ('Completed', 'Cancelled', 'Refunded', 'Pending')) AS BIGINT) AS affected_rows
FROM shop_orders WHERE status IS NOT NULL
GROUP BY TRIM(LOWER(status), ' ') HAVING COUNT(DISTINCT status) > 1

-- label_variants: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT 'DQ3_INCONSISTENT_CITY' AS check_name, 'MEDIUM' AS severity, TRIM(LOWER(city), ' ') AS normalized_value,
       array_to_string(list_sort(list(DISTINCT city)), ',') AS raw_variants,
       CAST(COUNT(DISTINCT city) AS BIGINT) AS variant_count
FROM customers WHERE city IS NOT NULL
GROUP BY TRIM(LOWER(city), ' ') HAVING COUNT(DISTINCT city) > 1
UNION ALL
SELECT 'DQ3_INCONSISTENT_CATEGORY' AS check_name, 'MEDIUM' AS severity, TRIM(LOWER(category), ' ') AS normalized_value,
       array_to_string(list_sort(list(DISTINCT category)), ',') AS raw_variants,
       CAST(COUNT(DISTINCT category) AS BIGINT) AS variant_count
FROM products WHERE category IS NOT NULL
GROUP BY TRIM(LOWER(category), ' ') HAVING COUNT(DISTINCT category) > 1

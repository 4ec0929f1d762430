-- duplicate_customers: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT 'DQ1_DUPLICATE_CUSTOMER' AS check_name, 'HIGH' AS severity, TRIM(LOWER(full_name), ' ') AS name_key, email,
       CAST(COUNT(*) AS BIGINT) AS duplicate_count,
       array_to_string(list_sort(list(customer_id)), ',') AS affected_ids
FROM customers WHERE email IS NOT NULL
GROUP BY TRIM(LOWER(full_name), ' '), email HAVING COUNT(*) > 1
ORDER BY name_key, email

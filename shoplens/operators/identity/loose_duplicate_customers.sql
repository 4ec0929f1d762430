-- loose_duplicate_customers: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH k AS (
    SELECT customer_id,
           TRIM(regexp_replace(lower(full_name), '[\t\n\x{0B}\f\r \x{85}\p{Z}]+', ' ', 'g'), ' ') AS name_key,
           regexp_replace(lower(email), '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g') AS email_key
    FROM customers WHERE email IS NOT NULL
)
SELECT name_key, email_key, CAST(COUNT(*) AS BIGINT) AS duplicate_count,
       array_to_string(list_sort(list(customer_id)), ',') AS affected_ids
FROM k GROUP BY name_key, email_key HAVING COUNT(*) > 1

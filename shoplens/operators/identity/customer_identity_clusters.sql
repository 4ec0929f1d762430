-- customer_identity_clusters: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH RECURSIVE links AS (
    SELECT customer_id, 'e' || chr(1) || regexp_replace(lower(email), '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g') AS link
    FROM customers WHERE email IS NOT NULL
    UNION
    SELECT customer_id, 'n' || chr(1) || regexp_replace(lower(full_name), '^[\t\n\x{0B}\f\r \x{85}\p{Z}]+|[\t\n\x{0B}\f\r \x{85}\p{Z}]+$', '', 'g') || chr(1) || signup_date
    FROM customers WHERE signup_date IS NOT NULL AND full_name IS NOT NULL
), edges AS (
    SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst
    FROM links a JOIN links b ON a.link = b.link
), reach(node, comp) AS (
    SELECT src, src FROM edges
    UNION
    SELECT e.dst, r.comp FROM reach r JOIN edges e ON e.src = r.node
), labels AS (
    SELECT node AS customer_id, MIN(comp) AS cluster_id FROM reach GROUP BY node
), sizes AS (
    SELECT cluster_id, COUNT(*) AS cluster_size FROM labels GROUP BY cluster_id
)
SELECT l.customer_id, CAST(l.cluster_id AS BIGINT) AS cluster_id, CAST(s.cluster_size AS BIGINT) AS cluster_size
FROM labels l JOIN sizes s ON s.cluster_id = l.cluster_id
WHERE s.cluster_size > 1

-- missing_values: the same rows, stated in DuckDB SQL over the raw shop tables.
SELECT 'DQ2_MISSING_EMAIL' AS check_name, 'MEDIUM' AS severity,
       CAST(COUNT(*) FILTER (WHERE email IS NULL) AS BIGINT) AS affected_rows,
       CASE WHEN (COUNT(*)) = 0 OR (COUNT(*)) IS NULL OR (COUNT(*) FILTER (WHERE email IS NULL)) IS NULL THEN NULL ELSE CAST(sign(COUNT(*) FILTER (WHERE email IS NULL)) * sign(COUNT(*)) * ((2 * abs(COUNT(*) FILTER (WHERE email IS NULL)) * 10000 + abs(COUNT(*))) // (2 * abs(COUNT(*)))) AS DOUBLE) / 100 END AS pct_of_table
FROM customers
UNION ALL
SELECT 'DQ2_MISSING_CITY', 'LOW', CAST(COUNT(*) FILTER (WHERE city IS NULL) AS BIGINT),
       CASE WHEN (COUNT(*)) = 0 OR (COUNT(*)) IS NULL OR (COUNT(*) FILTER (WHERE city IS NULL)) IS NULL THEN NULL ELSE CAST(sign(COUNT(*) FILTER (WHERE city IS NULL)) * sign(COUNT(*)) * ((2 * abs(COUNT(*) FILTER (WHERE city IS NULL)) * 10000 + abs(COUNT(*))) // (2 * abs(COUNT(*)))) AS DOUBLE) / 100 END
FROM customers

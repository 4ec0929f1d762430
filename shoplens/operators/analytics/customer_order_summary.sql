-- customer_order_summary: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH o AS (
    SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS d
    FROM shop_orders WHERE status = 'Completed' AND customer_id IS NOT NULL
), r AS (
    SELECT order_id, SUM(quantity * unit_price) AS rev FROM order_items WHERE quantity > 0 GROUP BY order_id
), pc AS (
    SELECT o.customer_id, MIN(d) AS f, MAX(d) AS l, COUNT(*) AS n, COUNT(DISTINCT d) AS nd, SUM(r.rev) AS rev
    FROM o LEFT JOIN r ON r.order_id = o.order_id
    GROUP BY o.customer_id
)
SELECT pc.customer_id, f AS first_order_date, l AS last_order_date, CAST(n AS BIGINT) AS completed_orders,
       CAST(nd AS BIGINT) AS order_days, CAST(COALESCE(ROUND(rev, 2), 0) AS DECIMAL(38,2)) AS completed_revenue,
       c.customer_id IS NOT NULL AS known_account
FROM pc LEFT JOIN customers c ON c.customer_id = pc.customer_id

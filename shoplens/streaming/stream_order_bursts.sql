WITH marked AS (
    SELECT customer_id, loaded_at,
        coalesce(loaded_at - lag(loaded_at) OVER (PARTITION BY customer_id ORDER BY loaded_at) > INTERVAL 12 HOURS, true) AS opens
    FROM shop_orders WHERE customer_id IS NOT NULL
), runs AS (
    SELECT customer_id, loaded_at, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS run FROM marked
)
SELECT customer_id, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, count(*) AS orders
FROM runs GROUP BY customer_id, run HAVING count(*) >= 3

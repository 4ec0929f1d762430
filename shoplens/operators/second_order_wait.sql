WITH days AS (
    SELECT DISTINCT customer_id, try_strptime(order_date, '%Y-%m-%d')::DATE AS day
    FROM shop_orders
    WHERE status = 'Completed' AND customer_id IS NOT NULL AND regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}')
), numbered AS (
    SELECT customer_id, day, row_number() OVER (PARTITION BY customer_id ORDER BY day) AS place
    FROM days WHERE day <= DATE '2024-12-01'
), waits AS (
    SELECT max(place) >= 2 AS returned, coalesce(max(day) FILTER (place = 2), DATE '2024-12-01') - min(day) AS days
    FROM numbered GROUP BY customer_id
), per_day AS (
    SELECT days, count(*) AS customers, count(*) FILTER (returned) AS reordered FROM waits GROUP BY days
), risk AS (
    SELECT days, sum(customers) OVER (ORDER BY days DESC) AS at_risk, reordered FROM per_day
)
SELECT days::INT AS days, at_risk::BIGINT AS at_risk, reordered,
    (SELECT product(1 - b.reordered / b.at_risk) FROM risk b WHERE b.days <= a.days) AS share_waiting
FROM risk a
WHERE reordered > 0

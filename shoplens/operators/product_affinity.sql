-- product_affinity: baskets joined with themselves.
WITH lines AS (
    SELECT DISTINCT order_id, product_id FROM order_items
    WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products)
      AND order_id IN (SELECT order_id FROM shop_orders WHERE status = 'Completed')
), holds AS (SELECT product_id, COUNT(*) AS n FROM lines GROUP BY product_id
), pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS pair_baskets
    FROM lines x JOIN lines y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
), everything AS (SELECT COUNT(DISTINCT order_id) AS n FROM lines)
SELECT product_a, product_b, pair_baskets, a.n AS baskets_a, b.n AS baskets_b, pair_baskets / e.n AS support,
       pair_baskets / a.n AS confidence_a_b, pair_baskets / b.n AS confidence_b_a, pair_baskets * e.n / (a.n * b.n) AS lift
FROM pairs JOIN holds a ON a.product_id = product_a JOIN holds b ON b.product_id = product_b, everything e

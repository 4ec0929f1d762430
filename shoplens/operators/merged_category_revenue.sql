WITH RECURSIVE labelled AS (
    SELECT product_id, lower(trim(category, ' ')) AS label, lower(product_name) AS name FROM products
), words AS (
    SELECT label, word, count(*) AS n
    FROM (SELECT label, unnest(list_distinct(regexp_extract_all(name, '[\p{L}\p{Nd}]+'))) AS word FROM labelled WHERE label IS NOT NULL)
    GROUP BY ALL
), lengths AS (
    SELECT label, sqrt(sum(n * n)) AS length FROM words GROUP BY label
), links AS (
    SELECT x.label AS a, y.label AS b
    FROM words x JOIN words y USING (word) JOIN lengths lx ON lx.label = x.label JOIN lengths ly ON ly.label = y.label
    GROUP BY x.label, y.label, lx.length, ly.length
    HAVING sum(x.n * y.n) / (lx.length * ly.length) >= 0.53
), reached(label, other) AS (
    SELECT DISTINCT label, label FROM labelled WHERE label IS NOT NULL
    UNION
    SELECT r.label, l.b FROM reached r JOIN links l ON l.a = r.other
), grouped AS (
    SELECT label, min(other) AS first_label FROM reached GROUP BY label
), sold AS (
    SELECT i.product_id, sum(i.quantity * i.unit_price) AS revenue
    FROM order_items i JOIN shop_orders o USING (order_id)
    WHERE o.status = 'Completed' AND i.quantity > 0
    GROUP BY i.product_id
), sizes AS (
    SELECT l.label, g.first_label, count(*) AS products, sum(s.revenue) AS revenue
    FROM labelled l LEFT JOIN grouped g USING (label) LEFT JOIN sold s USING (product_id)
    GROUP BY l.label, g.first_label
)
SELECT
    first(label ORDER BY products DESC, label) AS category,
    string_agg(label, '|' ORDER BY label) AS labels,
    sum(products)::BIGINT AS products,
    coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS revenue
FROM sizes
GROUP BY first_label

-- The category summary of the 1,500 earliest lines.
WITH lines AS (
    SELECT trim(lower(category), ' ') AS category, status, round(quantity * order_items.unit_price, 2) AS worth
    FROM products JOIN order_items USING (product_id) JOIN shop_orders USING (order_id)
    WHERE customer_id IN (SELECT customer_id FROM customers)
    ORDER BY CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(order_date, '%Y-%m-%d')::DATE END NULLS FIRST, order_item_id
    LIMIT 1500
), sums AS (
    SELECT category, coalesce(sum(worth) FILTER (status = 'Completed'), 0) AS revenue FROM lines GROUP BY category
)
SELECT category, revenue::DECIMAL(38, 2) AS revenue, coalesce(round(1e6 * revenue / nullif(sum(revenue) OVER (), 0)) / 1e6, 0) AS revenue_share
FROM sums
UNION ALL
SELECT 'TOTAL', sum(revenue)::DECIMAL(38, 2), NULL FROM sums HAVING count(*) > 0

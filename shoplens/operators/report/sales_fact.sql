-- sales_fact: the same rows, stated in DuckDB SQL over the raw shop tables.
WITH fact AS (
    SELECT i.order_item_id, o.order_id, CASE WHEN regexp_full_match(o.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(o.order_date, '%Y-%m-%d') AS DATE) END AS order_date, o.status, o.customer_id,
           TRIM(c.full_name, ' ') AS customer_name, TRIM(LOWER(c.city), ' ') AS city,
           p.product_id, p.product_name, TRIM(LOWER(p.category), ' ') AS category,
           i.quantity, i.unit_price, CAST(ROUND(i.quantity * i.unit_price, 2) AS DECIMAL(23,2)) AS line_total
    FROM order_items i
    JOIN shop_orders o ON o.order_id = i.order_id
    JOIN customers c ON c.customer_id = o.customer_id
    JOIN products p ON p.product_id = i.product_id
)
SELECT order_item_id, order_id, order_date, strftime(order_date, '%Y-%m') AS order_month, status, customer_id, customer_name, city, product_id, product_name, category, quantity, unit_price, line_total FROM fact

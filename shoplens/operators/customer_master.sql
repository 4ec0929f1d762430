-- customer_master: people numbered by a window over their accounts.
WITH people AS (
    SELECT *, CASE WHEN email IS NULL THEN customer_id
                   ELSE MIN(customer_id) OVER (PARTITION BY email, TRIM(LOWER(full_name), ' ')) END AS person
    FROM customers
), money AS (
    SELECT order_id, SUM(quantity * COALESCE(unit_price, 0)) AS m FROM order_items WHERE quantity > 0 GROUP BY order_id
), sales AS (
    SELECT person, COUNT(*) AS n, SUM(m) AS m FROM shop_orders JOIN people USING (customer_id) LEFT JOIN money USING (order_id)
    WHERE status = 'Completed' GROUP BY person
)
SELECT person AS customer_id, COUNT(*) AS account_count, ANY_VALUE(email) AS email,
       ARG_MAX(city, customer_id) FILTER (city IS NOT NULL) AS city,
       MIN(CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) END) AS first_signup,
       COALESCE(ANY_VALUE(sales.n), 0) AS completed_orders, CAST(COALESCE(ANY_VALUE(sales.m), 0) AS DECIMAL(38,2)) AS completed_revenue
FROM people LEFT JOIN sales USING (person) GROUP BY person

WITH stored AS (
    SELECT 'customers' AS table_name, customer_id AS row_id, unnest([
        {'column_name': 'full_name', 'old_value': full_name}, {'column_name': 'email', 'old_value': email},
        {'column_name': 'city', 'old_value': city}, {'column_name': 'signup_date', 'old_value': signup_date}], recursive := true)
    FROM customers
    UNION ALL
    SELECT 'products', product_id, unnest([
        {'column_name': 'category', 'old_value': category}, {'column_name': 'unit_price', 'old_value': unit_price::VARCHAR}], recursive := true)
    FROM products
    UNION ALL
    SELECT 'shop_orders', order_id, unnest([
        {'column_name': 'order_date', 'old_value': order_date}, {'column_name': 'status', 'old_value': status}], recursive := true)
    FROM shop_orders
    UNION ALL
    SELECT 'order_items', order_item_id, 'quantity', quantity::VARCHAR FROM order_items
), plain AS (
    SELECT *, regexp_replace(old_value, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS bare,
        column_name IN ('city', 'category', 'status') AS is_label
    FROM stored
), spellings AS (
    SELECT column_name, bare, count(*) AS n FROM plain WHERE is_label AND bare IS NOT NULL GROUP BY ALL
), labels AS (
    SELECT column_name, lower(bare) AS key, first(bare ORDER BY n DESC, bare) AS spelling FROM spellings GROUP BY ALL
), mended AS (
    SELECT p.table_name, p.row_id, p.column_name, p.old_value,
        CASE
            WHEN p.is_label THEN l.spelling
            WHEN p.column_name = 'full_name' THEN bare
            WHEN p.column_name = 'email' THEN lower(bare)
            WHEN p.column_name IN ('unit_price', 'quantity') THEN ltrim(p.old_value, '-')
            ELSE coalesce(
                CASE WHEN regexp_full_match(p.old_value, '\d\d/\d\d/\d{4}') THEN strftime(try_strptime(p.old_value, '%d/%m/%Y'), '%Y-%m-%d') END,
                CASE WHEN regexp_full_match(p.old_value, '\d\d\.\d\d\.\d{4}') THEN strftime(try_strptime(p.old_value, '%d.%m.%Y'), '%Y-%m-%d') END,
                CASE WHEN regexp_full_match(p.old_value, '\d{4}/\d\d/\d\d') THEN strftime(try_strptime(p.old_value, '%Y/%m/%d'), '%Y-%m-%d') END,
                p.old_value)
        END AS new_value
    FROM plain p LEFT JOIN labels l ON p.is_label AND l.column_name = p.column_name AND l.key = lower(p.bare)
)
SELECT table_name, row_id, column_name, old_value, new_value FROM mended WHERE old_value IS DISTINCT FROM new_value

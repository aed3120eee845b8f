WITH {{readings}},
cells AS (
    SELECT 'customers' AS source, 'full_name' AS column_name, full_name AS raw_value FROM customers
    UNION ALL SELECT 'customers', 'country', country FROM customers
    UNION ALL SELECT 'customers', 'segment', segment FROM customers
    UNION ALL SELECT 'customer_changes', 'new_segment', new_segment FROM customer_changes
    UNION ALL SELECT 'products', 'category', category FROM products
    UNION ALL SELECT 'orders', 'status', status FROM orders
    UNION ALL SELECT 'orders', 'channel', channel FROM orders
)
SELECT source, column_name, raw_value,
    CASE source WHEN 'products' THEN stripped WHEN 'orders' THEN lowered ELSE titled END AS clean_value,
    count(*) AS row_count
FROM cells LEFT JOIN labels ON raw = raw_value
WHERE raw_value IS NOT NULL
GROUP BY ALL

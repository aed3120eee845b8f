WITH {{readings}},
cells AS (
    SELECT 'customers' AS source, 'signup_date' AS column_name, signup_date AS raw_value FROM customers
    UNION ALL SELECT 'customer_changes', 'change_date', change_date FROM customer_changes
    UNION ALL SELECT 'orders', 'order_date', order_date FROM orders
    UNION ALL SELECT 'returns', 'return_date', return_date FROM returns
)
SELECT source, column_name, raw_value,
    CASE source WHEN 'customers' THEN day_first ELSE month_first END AS date_value,
    count(*) AS row_count
FROM cells LEFT JOIN dates ON raw = raw_value
WHERE raw_value IS NOT NULL
GROUP BY ALL

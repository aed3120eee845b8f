WITH {{readings}},
cells AS (
    SELECT 'products' AS source, 'unit_cost' AS column_name, unit_cost AS raw_value FROM products
    UNION ALL SELECT 'products', 'list_price', list_price FROM products
    UNION ALL SELECT 'order_items', 'quantity', quantity FROM order_items
    UNION ALL SELECT 'order_items', 'unit_price', unit_price FROM order_items
    UNION ALL SELECT 'order_items', 'discount_pct', discount_pct FROM order_items
    UNION ALL SELECT 'returns', 'qty_returned', qty_returned FROM returns
)
SELECT source, column_name, raw_value,
    CASE WHEN column_name IN ('quantity', 'qty_returned') THEN units::DOUBLE
         WHEN column_name = 'discount_pct' THEN fraction::DOUBLE ELSE price::DOUBLE END AS number_value,
    count(*) AS row_count
FROM cells LEFT JOIN numbers ON raw = raw_value
WHERE raw_value IS NOT NULL
GROUP BY ALL

WITH {{readings}},
keyed (source, business_key, key_date, src_row, content) AS (
    SELECT 'customers', customer_id, NULL::DATE, src_row, [full_name, email, country, segment, signup_date] FROM customers
    UNION ALL SELECT 'customer_changes', customer_id, month_first, src_row, [change_date, new_segment]
    FROM customer_changes JOIN dates ON raw = change_date WHERE month_first IS NOT NULL
    UNION ALL SELECT 'products', product_id, NULL, src_row, [product_name, category, unit_cost, list_price, description]
    FROM products
    UNION ALL SELECT 'orders', order_id, NULL, src_row, [customer_id, order_date, status, channel] FROM orders
    UNION ALL SELECT 'order_items', order_item_id, NULL, src_row, [order_id, product_id, quantity, unit_price, discount_pct]
    FROM order_items
    UNION ALL SELECT 'returns', return_id, NULL, src_row, [order_item_id, qty_returned, return_date, return_note] FROM returns
)
SELECT source, business_key, key_date, count(*) AS row_count, count(DISTINCT content) AS variant_count,
    min(src_row) AS first_src_row, max(src_row) AS last_src_row
FROM keyed WHERE business_key IS NOT NULL
GROUP BY ALL HAVING count(*) > 1

WITH {{cleaning}}
SELECT 'customer_changes' AS source, src_row, 'unknown_customer' AS finding, customer_id AS business_key
FROM clean_changes ANTI JOIN clean_customers USING (customer_id)
UNION ALL SELECT 'order_items', src_row, 'unknown_order', order_item_id
FROM clean_lines ANTI JOIN clean_orders USING (order_id)
UNION ALL SELECT 'orders', src_row, 'unknown_customer', order_id
FROM clean_orders ANTI JOIN clean_customers USING (customer_id) WHERE status = 'completed'
UNION ALL SELECT 'orders', src_row, 'no_lines', order_id
FROM clean_orders ANTI JOIN clean_lines USING (order_id) WHERE status = 'completed'

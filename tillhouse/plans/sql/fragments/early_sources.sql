{{early_customers}},
products_raw AS (SELECT * FROM products_raw WHERE received_at < TIMESTAMP '2025-04-01'),
orders_raw AS (SELECT * FROM orders_raw WHERE received_at < TIMESTAMP '2025-04-01'),
order_items_raw AS (SELECT * FROM order_items_raw WHERE received_at < TIMESTAMP '2025-04-01'),
{{early_returns}}

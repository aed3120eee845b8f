customers_raw AS (SELECT * FROM customers_raw WHERE received_at < TIMESTAMP '2025-04-01'),
customer_changes_raw AS (SELECT * FROM customer_changes_raw WHERE received_at < TIMESTAMP '2025-04-01')

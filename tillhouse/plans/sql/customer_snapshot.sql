WITH {{star}}
SELECT customer_sk, customer_id, full_name, country, segment, valid_from, valid_to, is_current
FROM dim_customer WHERE DATE '2024-12-31' BETWEEN valid_from AND valid_to

WITH {{cleaning}}
SELECT * FROM clean_customers

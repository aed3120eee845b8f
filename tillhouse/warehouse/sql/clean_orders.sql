WITH {{cleaning}}
SELECT * FROM clean_orders

WITH {{cleaning}}
SELECT * REPLACE (unit_cost::DOUBLE AS unit_cost, list_price::DOUBLE AS list_price) FROM clean_products

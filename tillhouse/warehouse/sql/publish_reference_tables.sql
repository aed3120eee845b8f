WITH {{cleaning}}
SELECT product_id, product_name, category, unit_cost::DOUBLE AS unit_cost, list_price::DOUBLE AS list_price, description
FROM clean_products

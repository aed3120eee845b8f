WITH {{cleaning}}
SELECT src_row, order_item_id, order_id, product_id,
    quantity::DOUBLE AS quantity, unit_price::DOUBLE AS unit_price, discount_pct::DOUBLE AS discount_pct
FROM clean_lines

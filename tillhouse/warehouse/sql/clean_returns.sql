WITH {{cleaning}}
SELECT * REPLACE (qty_returned::DOUBLE AS qty_returned) FROM clean_returns

WITH {{cleaning}}
SELECT order_item_id, l.quantity::DOUBLE AS quantity, count(*) AS return_count, sum(r.qty_returned)::DOUBLE AS qty_claimed,
    trunc(least(trunc(sum(r.qty_returned))::DECIMAL(30, 3), l.quantity))::BIGINT AS qty_returned,
    sum(r.qty_returned) > l.quantity AS over_returned,
    min(return_date) AS first_return_date, max(return_date) AS last_return_date
FROM clean_lines l JOIN clean_returns r USING (order_item_id)
GROUP BY order_item_id, l.quantity

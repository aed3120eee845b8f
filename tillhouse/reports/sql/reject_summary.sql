WITH {{cleaning}},
rules (source, reason) AS (VALUES
    ('customers', 'doublon customer_id'), ('customers', 'signup_date invalide'),
    ('customer_changes', 'change_date invalide'),
    ('products', 'list_price manquant'),
    ('orders', 'order_id nul'), ('orders', 'order_date invalide'),
    ('order_items', 'doublon order_item_id'), ('order_items', 'quantity invalide (<= 0)'),
    ('order_items', 'product_id orphelin'),
    ('returns', 'doublon return_id'), ('returns', 'qty_returned non numerique'),
    ('returns', 'order_item_id orphelin'), ('returns', 'return_date invalide')
)
SELECT r.source, r.reason, count(*) FILTER (v.reason = r.reason) AS rejected_rows, count(v.src_row) AS source_rows,
    count(v.src_row) FILTER (v.reason IS NULL) AS kept_rows, rejected_rows / nullif(source_rows, 0) AS rejected_share
FROM rules r LEFT JOIN verdicts v ON v.source = r.source
GROUP BY r.source, r.reason

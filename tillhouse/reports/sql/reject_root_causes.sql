WITH {{cleaning}},
parents AS (
    SELECT 'order_items' AS source, l.src_row, 'products' AS parent_source, min(p.src_row) AS parent_row
    FROM checked_lines l JOIN products p USING (product_id) WHERE l.reason = 'product_id orphelin' GROUP BY ALL
    UNION ALL SELECT 'returns', r.src_row, 'order_items', min(i.src_row)
    FROM checked_returns r JOIN order_items i USING (order_item_id) WHERE r.reason = 'order_item_id orphelin' GROUP BY ALL
)
SELECT o.source, o.src_row, o.business_key, root.source AS root_source, root.src_row AS root_src_row,
    root.reason AS root_reason, (a.src_row IS NOT NULL)::INTEGER + (b.src_row IS NOT NULL)::INTEGER AS depth
FROM rejects o
LEFT JOIN parents a ON a.source = o.source AND a.src_row = o.src_row
LEFT JOIN parents b ON b.source = a.parent_source AND b.src_row = a.parent_row
JOIN rejects root ON root.source = coalesce(b.parent_source, a.parent_source, o.source)
    AND root.src_row = coalesce(b.parent_row, a.parent_row, o.src_row)
WHERE o.reason IN ('product_id orphelin', 'order_item_id orphelin')

WITH {{cleaning}}
SELECT * EXCLUDE (src_row), 'kept' AS merge_action FROM clean_orders ANTI JOIN winning_fixes USING (order_id)
UNION ALL
SELECT * EXCLUDE (src_row), CASE WHEN order_id IN (SELECT order_id FROM clean_orders) THEN 'updated' ELSE 'inserted' END
FROM winning_fixes

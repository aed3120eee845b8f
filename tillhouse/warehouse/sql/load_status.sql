WITH {{star}},
fixed_orders AS (
    SELECT order_date, status FROM clean_orders ANTI JOIN winning_fixes USING (order_id)
    UNION ALL SELECT order_date, status FROM winning_fixes
),
loaded AS (
    SELECT run_ds AS ds, coalesce(fact_rows, 0) AS loaded_rows
    FROM ({{business_year}}) LEFT JOIN daily ON order_date = run_ds
),
touched AS (
    SELECT order_date FROM winning_fixes
    UNION SELECT order_date FROM clean_orders SEMI JOIN winning_fixes USING (order_id)
),
ordered AS (SELECT order_date AS ds, count(*) AS done FROM fixed_orders WHERE status = 'completed' GROUP BY ALL)
SELECT ds, coalesce(done, 0) AS completed_rows, coalesce(loaded_rows, 0) AS stored_rows,
    CASE WHEN loaded_rows IS NULL THEN 'not_loaded'
         WHEN loaded_rows > 0 AND done IS NULL THEN 'withdrawn'
         WHEN touched.order_date IS NOT NULL THEN 'stale'
         ELSE 'loaded' END AS status,
    status <> 'loaded' AS needs_load
FROM loaded FULL JOIN ordered USING (ds) LEFT JOIN touched ON order_date = ds

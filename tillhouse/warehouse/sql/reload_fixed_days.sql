WITH {{star}},
corrected AS (
    SELECT * FROM clean_orders ANTI JOIN winning_fixes USING (order_id) UNION ALL SELECT * FROM winning_fixes
),
reloaded AS (WITH clean_orders AS (SELECT * FROM corrected), {{modelling}} SELECT * FROM daily),
touched AS (
    SELECT order_date FROM winning_fixes
    UNION SELECT order_date FROM clean_orders SEMI JOIN winning_fixes USING (order_id)
)
SELECT order_date, coalesce(b.fact_rows, 0) AS rows_before, coalesce(a.fact_rows, 0) AS rows_after,
    coalesce(b.ca_net, 0)::DOUBLE AS ca_net_before, coalesce(a.ca_net, 0)::DOUBLE AS ca_net_after
FROM touched LEFT JOIN daily b USING (order_date) LEFT JOIN reloaded a USING (order_date)

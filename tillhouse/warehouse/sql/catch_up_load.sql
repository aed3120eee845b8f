WITH stored AS (
    WITH {{early_sources}}, {{star}} SELECT * EXCLUDE (customer_sk, price_filled, cost_unknown, line_row) FROM fact
),
{{star}},
target AS (SELECT * EXCLUDE (customer_sk, price_filled, cost_unknown, line_row) FROM fact),
differences AS (
    SELECT order_date, 1 AS removed FROM (SELECT * FROM stored EXCEPT ALL SELECT * FROM target)
    UNION ALL SELECT order_date, 0 FROM (SELECT * FROM target EXCEPT ALL SELECT * FROM stored)
),
stale AS (
    SELECT order_date, count(*) FILTER (removed = 1) AS rows_removed, count(*) FILTER (removed = 0) AS rows_added
    FROM differences GROUP BY ALL
)
SELECT order_date, rows_removed, rows_added, coalesce(fact_rows, 0) AS rows_after,
    coalesce(ca, 0)::DOUBLE AS ca_net_before, coalesce(ca_net, 0)::DOUBLE AS ca_net_after
FROM stale
LEFT JOIN daily USING (order_date)
LEFT JOIN (SELECT order_date, sum(montant_net_de_retours) AS ca FROM stored GROUP BY ALL) USING (order_date)

WITH {{cleaning}},
lags AS (
    SELECT 'customer_changes' AS source, received_at::DATE - change_date AS days FROM checked_changes
    UNION ALL SELECT 'orders', received_at::DATE - order_date FROM checked_orders
    UNION ALL SELECT 'returns', r.received_at::DATE - d.month_first FROM returns r JOIN dates d ON d.raw = r.return_date
),
sorted AS (
    SELECT source, count(*) AS row_count, count(*) FILTER (days < 0) AS early_rows,
        list(days ORDER BY days) FILTER (days >= 0) AS late
    FROM lags WHERE days IS NOT NULL GROUP BY source
)
SELECT source, row_count, early_rows, list_avg(late) AS mean_days,
    late[(50 * len(late) + 99) // 100]::INTEGER AS median_days,
    late[(95 * len(late) + 99) // 100]::INTEGER AS p95_days,
    late[(99 * len(late) + 99) // 100]::INTEGER AS p99_days,
    late[-1]::INTEGER AS max_days
FROM sorted

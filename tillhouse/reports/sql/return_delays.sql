WITH {{star}},
delays AS (
    SELECT category, (return_date - ordered)::INTEGER AS days
    FROM clean_returns
    JOIN (SELECT order_item_id, product_id, min(order_date) AS ordered FROM fact GROUP BY ALL) USING (order_item_id)
    JOIN latest_products USING (product_id)
),
listed AS (
    SELECT category, count(*) AS return_count, count(*) FILTER (days < 0) AS early_returns,
        list(days ORDER BY days) FILTER (days >= 0) AS timely
    FROM delays GROUP BY ALL
)
SELECT category, return_count, early_returns, list_avg(timely) AS mean_days, timely[(len(timely) + 1) // 2] AS median_days,
    timely[(95 * len(timely) + 99) // 100] AS p95_days, timely[-1] AS max_days
FROM listed

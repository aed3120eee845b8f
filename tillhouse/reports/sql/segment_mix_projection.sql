WITH RECURSIVE states AS (
    WITH {{star}}
    SELECT customer_id, step, segment
    FROM (SELECT step, last_day(DATE '2024-06-01' + INTERVAL (step) MONTH) AS month_end FROM range(13) steps(step))
    JOIN dim_customer ON month_end BETWEEN valid_from AND valid_to AND signup_date <= month_end AND customer_id IS NOT NULL
),
observed AS (
    SELECT a.segment, b.segment AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.segment) AS chance
    FROM states a JOIN states b ON b.customer_id = a.customer_id AND b.step = a.step + 1
    GROUP BY a.segment, b.segment
),
chances AS (
    SELECT * FROM observed
    UNION ALL
    SELECT segment, segment, (NOT EXISTS (SELECT 1 FROM observed o WHERE o.segment IS NOT DISTINCT FROM s.segment))::INTEGER
    FROM (SELECT DISTINCT segment FROM states) s
),
mix (months_ahead, segment, expected_customers) AS (
    SELECT 0, segment, (count(*) FILTER (step = 12))::DOUBLE FROM states GROUP BY segment
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM mix JOIN chances ON chances.segment IS NOT DISTINCT FROM mix.segment
    WHERE months_ahead < 24 GROUP BY 1, 2
)
SELECT * FROM mix

WITH {{star}},
moves AS (
    SELECT customer_id, valid_from, lag(segment) OVER history AS from_segment, segment AS to_segment
    FROM dim_customer WHERE valid_from <= valid_to
    WINDOW history AS (PARTITION BY customer_id ORDER BY customer_sk)
    QUALIFY row_number() OVER history > 1 AND from_segment IS DISTINCT FROM to_segment
)
SELECT strftime(valid_from, '%Y-%m') AS year_month, from_segment, to_segment, count(*) AS moves,
    count(DISTINCT customer_id) AS customers, avg(days) AS mean_days_before
FROM (SELECT *, valid_from - lag(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS days FROM moves)
GROUP BY ALL

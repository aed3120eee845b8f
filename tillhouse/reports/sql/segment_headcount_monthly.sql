WITH {{star}}
SELECT month_end, segment, count(*) AS customers, count(*) FILTER (last_day(signup_date) = month_end) AS new_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY month_end) AS customer_share
FROM (SELECT DISTINCT last_day(order_date) AS month_end FROM dim_date)
JOIN dim_customer ON month_end BETWEEN valid_from AND valid_to AND signup_date <= month_end AND customer_id IS NOT NULL
GROUP BY month_end, segment

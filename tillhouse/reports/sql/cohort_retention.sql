WITH {{star}},
members AS (
    SELECT customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY strftime(signup_date, '%Y-%m')) AS cohort_size
    FROM clean_customers WHERE customer_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', date_trunc('month', signup_date), date_trunc('month', order_date))::INTEGER AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) / cohort_size AS retention,
    sum(montant_net_de_retours)::DOUBLE AS ca_net
FROM fact JOIN members USING (customer_id)
WHERE year_month >= cohort_month
GROUP BY 1, 2, 3

WITH stored AS (WITH {{early_customers}}, {{star}} SELECT * FROM fact),
{{star}}
SELECT f.year_month, count(*) AS fact_rows,
    count(*) FILTER (f.customer_sk IS DISTINCT FROM v.customer_sk) AS rekeyed_rows,
    count(*) FILTER (f.customer_sk IS NOT NULL AND o.customer_id IS DISTINCT FROM f.customer_id) AS wrong_customer_rows,
    count(*) FILTER (f.segment_at_order IS DISTINCT FROM v.segment) AS resegmented_rows
FROM stored f
LEFT JOIN dim_customer v ON v.customer_id = f.customer_id AND f.order_date BETWEEN v.valid_from AND v.valid_to
LEFT JOIN dim_customer o ON o.customer_sk = f.customer_sk
GROUP BY ALL

WITH {{star}}
SELECT d.order_date AS ds, count(o.src_row) AS order_rows,
    count(*) FILTER (o.status = 'completed') AS completed_rows, completed_rows > 0 AS has_new_data
FROM dim_date d LEFT JOIN clean_orders o USING (order_date)
GROUP BY d.order_date

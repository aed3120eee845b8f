WITH {{star}}
SELECT run_ds, 'fct_sales' AS table_name, coalesce(fact_rows, 0) AS rows_loaded, 'success' AS status,
    coalesce(ca_net, 0)::DOUBLE AS stored_ca_net
FROM ({{business_year}}) LEFT JOIN daily ON order_date = run_ds

WITH {{star}}
SELECT run_ds, CASE WHEN run_ds < DATE '2024-11-29' THEN 1 ELSE 2 END AS attempt, 1::BIGINT AS audit_rows,
    coalesce(fact_rows, 0) AS stored_rows, coalesce(ca_net, 0)::DOUBLE AS stored_ca_net
FROM ({{business_year}}) LEFT JOIN daily ON order_date = run_ds

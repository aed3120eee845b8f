WITH {{star}},
runs AS (
    SELECT *, ds IN (SELECT order_date FROM clean_orders WHERE status = 'completed') AS loads
    FROM (VALUES (1, DATE '2024-12-25'), (2, DATE '2024-11-29'), (3, DATE '2024-11-29')) planned(run_no, ds)
),
loaded_days AS (SELECT DISTINCT r.run_no, e.ds FROM runs r JOIN runs e ON e.run_no <= r.run_no AND e.loads),
states AS (
    SELECT run_no, count(order_date) AS fact_rows, sum(montant_net_de_retours) AS ca_net,
        CASE WHEN count(order_date) = 0 THEN 'fct_sales est vide'
             WHEN count(order_date) > count(customer_sk) THEN 'customer_sk nul'
             WHEN min(montant_net_de_retours) < 0 THEN 'montant_net_de_retours negatif' END AS failure
    FROM loaded_days LEFT JOIN fact ON order_date = ds GROUP BY run_no
)
SELECT run_no, ds,
    CASE WHEN NOT loads THEN 'no_new_data' WHEN failure IS NULL THEN 'passed' ELSE 'gate_failed' END AS outcome,
    CASE WHEN loads THEN failure END AS failed_check, fact_rows,
    (sum(loads::INTEGER) OVER (ORDER BY run_no))::BIGINT AS audit_rows, ca_net::DOUBLE AS mart_ca_net
FROM runs LEFT JOIN states USING (run_no)

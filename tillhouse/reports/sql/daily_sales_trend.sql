WITH {{star}},
days AS (
    SELECT order_date, count(DISTINCT order_id) AS nb_commandes, coalesce(sum(montant_net_de_retours), 0) AS ca
    FROM dim_date LEFT JOIN fact USING (order_date) GROUP BY ALL
)
SELECT order_date, nb_commandes, ca::DOUBLE AS ca_net,
    (SELECT avg(ca) FROM days e WHERE e.order_date BETWEEN d.order_date - 6 AND d.order_date) AS ca_net_avg_7d,
    (sum(ca) OVER (PARTITION BY year(order_date) ORDER BY order_date))::DOUBLE AS ca_net_ytd,
    (SELECT ca::DOUBLE FROM days e WHERE e.order_date = d.order_date - 364) AS ca_net_year_ago
FROM days d

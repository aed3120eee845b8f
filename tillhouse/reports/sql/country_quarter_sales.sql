WITH {{star}},
quarters AS (
    SELECT c.country, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
        count(DISTINCT f.customer_id) AS buyers, count(DISTINCT order_id) AS nb_commandes, sum(montant_net_de_retours) AS ca
    FROM fact f LEFT JOIN dim_customer c USING (customer_sk) GROUP BY ALL
)
SELECT q.country, q.year, q.quarter, q.buyers, q.nb_commandes, q.ca::DOUBLE AS ca_net,
    100 * (q.ca - e.ca)::DOUBLE / nullif(e.ca, 0)::DOUBLE AS growth_pct
FROM quarters q
LEFT JOIN quarters e ON e.country IS NOT DISTINCT FROM q.country AND e.year = q.year - 1 AND e.quarter = q.quarter

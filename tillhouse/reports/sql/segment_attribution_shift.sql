WITH {{star}}
SELECT segment_at_order, c.segment AS current_segment, count(DISTINCT customer_id) AS customers,
    count(DISTINCT order_id) AS nb_commandes, sum(montant_net_de_retours)::DOUBLE AS ca_net
FROM fact f JOIN dim_customer c USING (customer_id)
WHERE f.customer_sk IS NOT NULL AND c.is_current = 1
GROUP BY ALL

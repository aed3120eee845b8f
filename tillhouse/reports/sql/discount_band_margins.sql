WITH {{star}}
SELECT channel,
    CASE WHEN discount_pct = 0 THEN 'none'
         WHEN discount_pct > 0 AND discount_pct <= 0.1 THEN 'low'
         WHEN discount_pct > 0.1 AND discount_pct <= 0.25 THEN 'medium'
         WHEN discount_pct > 0.25 AND discount_pct <= 1 THEN 'high' ELSE 'out_of_range' END AS band,
    count(*) AS fact_rows, sum(montant_brut - montant_net)::DOUBLE AS discount_amount,
    sum(montant_net_de_retours)::DOUBLE AS ca_net,
    100 * sum(marge)::DOUBLE / nullif(sum(montant_net_de_retours), 0)::DOUBLE AS taux_marge_pct,
    100 * sum(qty_returned)::DOUBLE / sum(quantity)::DOUBLE AS taux_retour_pct
FROM fact GROUP BY 1, 2

WITH {{star}}
SELECT year_month, count(*) AS fact_rows, sum(montant_net_de_retours)::DOUBLE AS ca_net, sum(fact.marge)::DOUBLE AS marge,
    count(*) FILTER (price_filled) AS filled_price_rows,
    coalesce(sum(montant_net_de_retours) FILTER (price_filled), 0)::DOUBLE AS filled_price_ca_net,
    count(*) FILTER (cost_unknown) AS unknown_cost_rows,
    coalesce(sum(fact.marge) FILTER (cost_unknown), 0)::DOUBLE AS unknown_cost_marge
FROM fact GROUP BY year_month

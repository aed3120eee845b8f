WITH {{star}}
SELECT grouping(year_quarter, category, channel, segment_at_order)::INTEGER AS grouping_level,
    year_quarter, category, channel, segment_at_order, count(*) AS fact_rows, count(DISTINCT order_id) AS nb_commandes,
    sum(montant_net_de_retours)::DOUBLE AS ca_net, sum(marge)::DOUBLE AS marge
FROM fact JOIN latest_products USING (product_id)
GROUP BY CUBE (year_quarter, category, channel, segment_at_order)
HAVING count(*) > 0

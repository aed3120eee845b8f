WITH {{star}}
SELECT year_month, sum(montant_net_de_retours)::DOUBLE AS ca_net, sum(marge)::DOUBLE AS marge,
    sum(quantity)::DOUBLE AS qte_vendue, sum(qty_returned)::BIGINT AS qte_retournee,
    CASE WHEN max(order_date) < DATE '2025-05-20' THEN 'kept'
         WHEN min(order_date) >= DATE '2025-05-20' THEN 'inserted' ELSE 'updated' END AS merge_action
FROM fact GROUP BY year_month

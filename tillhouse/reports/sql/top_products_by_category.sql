WITH {{star}}
SELECT year_quarter, category,
    (row_number() OVER (PARTITION BY year_quarter, category ORDER BY sum(montant_net_de_retours) DESC, product_id))::INTEGER
        AS product_rank,
    product_id, sum(montant_net_de_retours)::DOUBLE AS ca_net, sum(marge)::DOUBLE AS marge,
    sum(quantity)::DOUBLE AS qte_vendue, sum(qty_returned)::BIGINT AS qte_retournee
FROM fact JOIN latest_products USING (product_id)
GROUP BY year_quarter, category, product_id
QUALIFY product_rank <= 10

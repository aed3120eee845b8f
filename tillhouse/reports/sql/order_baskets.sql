WITH {{star}}
SELECT order_id, order_date, customer_id, max(segment_at_order) AS segment_at_order, count(*) AS fact_rows,
    count(DISTINCT product_id) AS product_count, sum(f.montant_brut)::DOUBLE AS montant_brut,
    sum(f.montant_brut - montant_net)::DOUBLE AS discount_amount, sum(f.montant_retourne)::DOUBLE AS montant_retourne,
    sum(montant_net_de_retours)::DOUBLE AS ca_net, sum(f.marge)::DOUBLE AS marge
FROM fact f GROUP BY order_id, order_date, customer_id

WITH {{star}}
SELECT year_month, count(*) FILTER (qty_returned * discount_pct * sign(unit_price) <> 0) AS affected_rows,
    sum(montant_retourne)::DOUBLE AS montant_retourne,
    sum(montant_retourne * discount_pct)::DOUBLE AS refund_excess,
    sum(montant_net_de_retours)::DOUBLE AS ca_net,
    sum((quantity - qty_returned)::DECIMAL(19, 3) * unit_price * (1 - discount_pct))::DOUBLE AS ca_net_at_paid_price
FROM fact GROUP BY year_month

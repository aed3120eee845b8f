WITH {{star}},
findings AS (
    SELECT 'price_not_positive' AS finding, * FROM fact WHERE unit_price <= 0
    UNION ALL SELECT 'discount_out_of_range', * FROM fact WHERE discount_pct < 0 OR discount_pct > 1
    UNION ALL SELECT 'fractional_quantity', * FROM fact WHERE quantity <> trunc(quantity)
    UNION ALL SELECT 'negative_return', * FROM fact WHERE qty_returned < 0
    UNION ALL SELECT 'sold_below_cost', * FROM fact WHERE NOT cost_unknown AND montant_net < cout_total
)
SELECT year_month, finding, count(*) AS fact_rows,
    sum(montant_net_de_retours)::DOUBLE AS ca_net, sum(marge)::DOUBLE AS marge
FROM findings GROUP BY year_month, finding

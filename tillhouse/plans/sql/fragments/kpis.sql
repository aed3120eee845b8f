-- The three KPIs over a table named `sales`. Quotients are rounded by integer division, hence only once.
-- Amounts have eleven decimals, so without the point they are exact integers of one scale.
months AS (
    SELECT year_month, sum(montant_net_de_retours) AS ca, sum(marge) AS margin,
        lag(sum(montant_net_de_retours)) OVER (ORDER BY year_month) AS previous
    FROM sales GROUP BY year_month
),
monthly_revenue AS (
    SELECT year_month, round(ca, 2)::DOUBLE AS ca_net, round(margin, 2)::DOUBLE AS marge,
        sign(m) * sign(c) * ((abs(m) * 2000 + abs(c)) // nullif(abs(c) * 2, 0)) / 10 AS taux_marge_pct,
        sign(c - p) * sign(p) * ((abs(c - p) * 2000 + abs(p)) // nullif(abs(p) * 2, 0)) / 10 AS variation_pct
    FROM (
        SELECT *, replace(ca::VARCHAR, '.', '')::HUGEINT AS c, replace(margin::VARCHAR, '.', '')::HUGEINT AS m,
            replace(previous::VARCHAR, '.', '')::HUGEINT AS p
        FROM months
    )
),
return_rate AS (
    SELECT category, sold::DOUBLE AS qte_vendue, back::BIGINT AS qte_retournee,
        sign(back) * ((abs(back) * 20000000 + (sold * 1000)::HUGEINT) // (sold * 2000)::HUGEINT) / 100 AS taux_retour_pct
    FROM (
        SELECT p.category, sum(f.quantity) AS sold, sum(f.qty_returned) AS back
        FROM sales f JOIN clean_products p USING (product_id) GROUP BY ALL
    )
),
average_basket AS (
    SELECT segment_at_order, n AS nb_commandes, round(ca, 2)::DOUBLE AS ca_net_total,
        sign(ca) * ((replace(abs(ca)::VARCHAR, '.', '')::HUGEINT + n * 500000000) // (n::HUGEINT * 1000000000)) / 100
            AS panier_moyen
    FROM (SELECT segment_at_order, count(DISTINCT order_id) AS n, sum(montant_net_de_retours) AS ca FROM sales GROUP BY ALL)
)

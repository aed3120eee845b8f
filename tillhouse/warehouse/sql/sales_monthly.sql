WITH {{star}}
SELECT year_month, ca_net::DOUBLE AS ca_net, marge::DOUBLE AS marge, qte_vendue::DOUBLE AS qte_vendue, qte_retournee
FROM mart

WITH {{star}},
buyers AS (
    SELECT customer_id, (DATE '2025-06-30' - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS nb_commandes, sum(montant_net_de_retours) AS ca
    FROM fact SEMI JOIN clean_customers USING (customer_id)
    WHERE order_date <= DATE '2025-06-30' GROUP BY ALL
)
SELECT customer_id, recency_days, nb_commandes, ca::DOUBLE AS ca_net,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY nb_commandes) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY ca) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM buyers

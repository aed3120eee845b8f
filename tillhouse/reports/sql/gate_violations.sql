WITH {{star}},
failures AS (
    SELECT 'customer_sk nul' AS check_name,
        CASE WHEN customer_id IS NULL THEN 'no_customer_id'
             WHEN customer_id IN (SELECT customer_id FROM customers EXCEPT SELECT customer_id FROM clean_customers)
             THEN 'customer_rejected' ELSE 'unknown_customer' END AS cause, *
    FROM fact WHERE customer_sk IS NULL
    UNION ALL
    SELECT 'montant_net_de_retours negatif',
        CASE WHEN montant_net < 0 THEN 'negative_before_returns' ELSE 'refund_exceeds_paid' END, *
    FROM fact WHERE montant_net_de_retours < 0
)
SELECT check_name, cause, order_item_id, order_id, customer_id, order_date,
    montant_net_de_retours::DOUBLE AS montant_net_de_retours
FROM failures

WITH {{star}},
checks (check_no, check_name, violations) AS (
    SELECT 1, 'fct_sales absente', 0::BIGINT
    UNION ALL SELECT 2, 'fct_sales est vide', (count(*) = 0)::BIGINT FROM fact
    UNION ALL SELECT 3, 'customer_sk nul', count(*) FROM fact WHERE customer_sk IS NULL
    UNION ALL SELECT 4, 'produits orphelins', count(*) FROM fact ANTI JOIN clean_products USING (product_id)
    UNION ALL SELECT 5, 'montant_net_de_retours negatif', count(*) FROM fact WHERE montant_net_de_retours < 0
)
SELECT *, violations = 0 AS passed,
    check_no IS NOT DISTINCT FROM (SELECT min(check_no) FROM checks WHERE violations > 0) AS blocking
FROM checks

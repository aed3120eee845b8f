WITH {{star}},
catalogue AS (
    SELECT product_id, sum(montant_net_de_retours) AS ca FROM latest_products LEFT JOIN fact USING (product_id) GROUP BY ALL
),
earners AS (
    SELECT product_id, row_number() OVER best AS revenue_rank, sum(ca) OVER best AS so_far, sum(ca) OVER () AS total
    FROM catalogue WHERE ca > 0 WINDOW best AS (ORDER BY ca DESC, product_id)
)
SELECT product_id, coalesce(ca, 0)::DOUBLE AS ca_net, revenue_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN ca IS NULL THEN 'unsold' WHEN ca <= 0 THEN 'no_revenue'
         WHEN so_far - ca < 0.8 * total THEN 'A' WHEN so_far - ca < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM catalogue LEFT JOIN earners USING (product_id)

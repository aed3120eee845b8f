WITH {{star}},
sales AS (SELECT * FROM fact),
{{kpis}}
SELECT * FROM average_basket ORDER BY panier_moyen DESC, segment_at_order

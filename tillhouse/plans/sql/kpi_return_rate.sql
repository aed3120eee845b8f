WITH {{star}},
sales AS (SELECT * FROM fact),
{{kpis}}
SELECT * FROM return_rate ORDER BY taux_retour_pct DESC, category

WITH {{star}},
sales AS (SELECT * FROM fact),
{{kpis}}
SELECT * FROM monthly_revenue ORDER BY year_month

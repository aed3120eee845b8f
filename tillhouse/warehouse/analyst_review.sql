-- An example of an analyst's file. Run it with:
--   python -m tillhouse sql <warehouse> tillhouse/warehouse/analyst_review.sql

-- Margin by month; a month without sales has no row.
SELECT year_month, round(ca_net, 2) AS ca_net, round(marge, 2) AS marge
FROM sales_monthly
ORDER BY year_month;

-- Revenue by quarter and country of the buyer.
SELECT d.year, d.quarter, c.country, round(sum(f.montant_net_de_retours), 2) AS ca_net
FROM fct_sales f
JOIN dim_date d ON d.order_date = f.order_date
LEFT JOIN dim_customer_scd c ON c.customer_sk = f.customer_sk
GROUP BY d.year, d.quarter, c.country
ORDER BY d.year, d.quarter, c.country;

-- Catalogue rows that never sold, by category.
SELECT category, count(*) AS unsold_products
FROM dim_product p
LEFT ANTI JOIN (SELECT DISTINCT product_id FROM fct_sales) f ON f.product_id = p.product_id
GROUP BY category
ORDER BY category;

-- What the quarantine holds.
SELECT source, reason, count(*) AS rejected_rows
FROM rejects
GROUP BY source, reason
ORDER BY source, reason;

-- Days that were loaded without any sale.
SELECT run_ds
FROM audit_runs
GROUP BY run_ds
HAVING max_by(rows_loaded, logged_at) = 0
ORDER BY run_ds;

WITH {{star}}
SELECT 'dim_customer_scd' AS table_name, true AS is_present, count(*) AS row_count FROM dim_customer
UNION ALL SELECT 'dim_product', true, count(*) FROM clean_products
UNION ALL SELECT 'dim_date', true, count(*) FROM dim_date
UNION ALL SELECT 'fct_sales', true, count(*) FROM fact WHERE order_date IN ({{business_year}})
UNION ALL SELECT 'sales_monthly', false, NULL
UNION ALL SELECT 'rejects', true, count(*) FROM rejects

WITH {{star}}
SELECT {{fact_columns}} FROM fact WHERE order_date IN (DATE '2024-11-28', DATE '2024-11-29')

WITH {{star}}
SELECT {{fact_columns}} FROM fact

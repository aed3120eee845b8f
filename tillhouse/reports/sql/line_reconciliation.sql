WITH {{star}},
loaded AS (SELECT line_row AS src_row, count(*) AS copies, sum(montant_brut) AS gross FROM fact GROUP BY ALL)
SELECT CASE WHEN reason IS NOT NULL THEN reason
            WHEN NOT coalesce(order_id IN (SELECT order_id FROM clean_orders), false) THEN 'unknown_order'
            WHEN copies IS NULL THEN 'not_completed'
            WHEN copies = 1 THEN 'loaded_once' ELSE 'loaded_repeatedly' END AS fate,
    count(*) AS line_count,
    (sum(quantity::DECIMAL(19, 3) * unit_price) FILTER (reason IS NULL))::DOUBLE AS line_gross,
    coalesce(sum(copies), 0)::BIGINT AS fact_rows, coalesce(sum(gross), 0)::DOUBLE AS fact_gross
FROM checked_lines LEFT JOIN loaded USING (src_row)
GROUP BY 1

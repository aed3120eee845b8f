WITH earlier AS (WITH {{early_returns}}, {{star}} SELECT * FROM fact),
{{star}},
changed AS (
    SELECT order_date, count(DISTINCT order_item_id) AS lines_changed
    FROM fact a JOIN earlier b USING (order_date, order_item_id)
    WHERE a.qty_returned <> b.qty_returned GROUP BY ALL
),
stored AS (SELECT order_date, sum(qty_returned) AS units, sum(montant_net_de_retours) AS ca FROM earlier GROUP BY ALL)
SELECT order_date, lines_changed, units::BIGINT AS qty_returned_before, qty_returned AS qty_returned_after,
    ca::DOUBLE AS ca_net_before, ca_net::DOUBLE AS ca_net_after
FROM changed JOIN stored USING (order_date) JOIN daily USING (order_date)

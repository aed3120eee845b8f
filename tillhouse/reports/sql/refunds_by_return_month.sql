WITH {{star}},
claims AS (
    SELECT m.order_item_id, m.return_month, sum(r.qty_returned) AS by_its_end,
        coalesce(sum(r.qty_returned) FILTER (strftime(r.return_date, '%Y-%m') < m.return_month), 0) AS before_it
    FROM (SELECT DISTINCT order_item_id, strftime(return_date, '%Y-%m') AS return_month FROM clean_returns) m
    JOIN clean_returns r ON r.order_item_id = m.order_item_id AND strftime(r.return_date, '%Y-%m') <= m.return_month
    GROUP BY ALL
),
refunds AS (
    SELECT year_month AS order_month, return_month, unit_price,
        trunc(least(trunc(by_its_end)::DECIMAL(30, 3), quantity))::BIGINT
            - trunc(least(trunc(before_it)::DECIMAL(30, 3), quantity))::BIGINT AS units
    FROM fact JOIN claims USING (order_item_id)
)
SELECT order_month, return_month, sum(units)::BIGINT AS qte_retournee, sum(units * unit_price)::DOUBLE AS montant_retourne
FROM refunds GROUP BY ALL

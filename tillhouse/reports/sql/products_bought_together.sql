WITH {{star}},
contents AS (SELECT DISTINCT order_id, product_id FROM fact),
holding AS (SELECT product_id, count(*) AS orders FROM contents GROUP BY ALL),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, count(*) AS shared_orders
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT p.product_id,
    (row_number() OVER (PARTITION BY p.product_id ORDER BY shared_orders DESC, companion_id))::INTEGER AS companion_rank,
    companion_id, shared_orders, shared_orders / a.orders AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM contents) / b.orders AS lift
FROM pairs p JOIN holding a ON a.product_id = p.product_id JOIN holding b ON b.product_id = p.companion_id
QUALIFY companion_rank <= 5

WITH RECURSIVE contents AS (WITH {{star}} SELECT DISTINCT order_id, product_id FROM fact),
everything AS (SELECT count(DISTINCT order_id) AS orders, greatest(5, orders / 1000) AS needed FROM contents),
-- One row per frequent set and order that holds it. Each step adds a product that sorts after the last.
held (product_ids, last_id, set_size, order_id) AS (
    SELECT product_id, product_id, 1, order_id FROM contents
    QUALIFY count(*) OVER (PARTITION BY product_id) >= (SELECT needed FROM everything)
    UNION ALL
    SELECT h.product_ids || '|' || c.product_id, c.product_id, h.set_size + 1, h.order_id
    FROM held h JOIN contents c ON c.order_id = h.order_id AND c.product_id > h.last_id
    QUALIFY count(*) OVER (PARTITION BY h.product_ids, c.product_id) >= (SELECT needed FROM everything)
)
SELECT product_ids, set_size, count(*) AS order_count, count(*) / (SELECT orders FROM everything) AS support
FROM held WHERE set_size > 1 GROUP BY product_ids, set_size

{{readings}},
-- Every row of each source with its reject reason, and the clean rows.
checked_customers AS (
    SELECT c.src_row, c.customer_id, n.titled AS full_name,
        CASE WHEN e.stripped IS NOT NULL THEN c.email END AS email,
        k.titled AS country, s.titled AS segment, d.day_first AS signup_date, e.stripped IS NULL AS email_manquant,
        CASE WHEN row_number() OVER (PARTITION BY c.customer_id ORDER BY c.src_row) > 1 THEN 'doublon customer_id'
             WHEN d.day_first IS NULL THEN 'signup_date invalide' END AS reason
    FROM customers c
    LEFT JOIN labels n ON n.raw = c.full_name
    LEFT JOIN labels e ON e.raw = c.email
    LEFT JOIN labels k ON k.raw = c.country
    LEFT JOIN labels s ON s.raw = c.segment
    LEFT JOIN dates d ON d.raw = c.signup_date
),
clean_customers AS (SELECT * EXCLUDE (reason) FROM checked_customers WHERE reason IS NULL),
checked_changes AS (
    SELECT c.src_row, c.customer_id, d.month_first AS change_date, s.titled AS new_segment, c.received_at,
        CASE WHEN d.month_first IS NULL THEN 'change_date invalide' END AS reason
    FROM customer_changes c
    LEFT JOIN labels s ON s.raw = c.new_segment
    LEFT JOIN dates d ON d.raw = c.change_date
),
clean_changes AS (SELECT * EXCLUDE (reason, received_at) FROM checked_changes WHERE reason IS NULL),
checked_products AS (
    SELECT p.src_row, p.product_id, p.product_name, coalesce(k.stripped, 'Non categorise') AS category,
        c.price AS unit_cost, l.price AS list_price, p.description, p.received_at,
        CASE WHEN l.price IS NULL THEN 'list_price manquant' END AS reason
    FROM products p
    LEFT JOIN labels k ON k.raw = p.category
    LEFT JOIN numbers c ON c.raw = p.unit_cost
    LEFT JOIN numbers l ON l.raw = p.list_price
),
clean_products AS (SELECT * EXCLUDE (reason, received_at) FROM checked_products WHERE reason IS NULL),
latest_products AS (
    SELECT * FROM clean_products WHERE product_id IS NOT NULL
    QUALIFY src_row = max(src_row) OVER (PARTITION BY product_id)
),
checked_orders_and_fixes AS (
    SELECT o.is_fix, o.src_row, o.order_id, o.customer_id, d.month_first AS order_date,
        s.lowered AS status, c.lowered AS channel, o.received_at,
        CASE WHEN coalesce(regexp_replace(o.order_id, {{white_space}}, '', 'g'), '') = '' THEN 'order_id nul'
             WHEN d.month_first IS NULL THEN 'order_date invalide' END AS reason
    FROM (SELECT false AS is_fix, * FROM orders UNION ALL BY NAME SELECT true AS is_fix, * FROM order_fixes) o
    LEFT JOIN labels s ON s.raw = o.status
    LEFT JOIN labels c ON c.raw = o.channel
    LEFT JOIN dates d ON d.raw = o.order_date
),
checked_orders AS (SELECT * EXCLUDE (is_fix) FROM checked_orders_and_fixes WHERE NOT is_fix),
clean_orders AS (SELECT * EXCLUDE (reason, received_at) FROM checked_orders WHERE reason IS NULL),
winning_fixes AS (
    SELECT * EXCLUDE (is_fix, reason, received_at) FROM checked_orders_and_fixes WHERE is_fix AND reason IS NULL
    QUALIFY src_row = max(src_row) OVER (PARTITION BY order_id)
),
checked_lines AS (
    SELECT i.src_row, i.order_item_id, i.order_id, i.product_id, q.units AS quantity,
        coalesce(u.price, p.list_price) AS unit_price, coalesce(d.fraction, 0)::DECIMAL(7, 4) AS discount_pct,
        u.price IS NULL AS price_filled,
        CASE WHEN row_number() OVER (PARTITION BY i.order_item_id ORDER BY i.src_row) > 1 THEN 'doublon order_item_id'
             WHEN q.units IS NULL OR q.units <= 0 THEN 'quantity invalide (<= 0)'
             WHEN p.product_id IS NULL THEN 'product_id orphelin' END AS reason
    FROM order_items i
    LEFT JOIN numbers q ON q.raw = i.quantity
    LEFT JOIN numbers u ON u.raw = i.unit_price
    LEFT JOIN numbers d ON d.raw = i.discount_pct
    LEFT JOIN latest_products p ON p.product_id = i.product_id
),
clean_lines AS (SELECT * EXCLUDE (reason) FROM checked_lines WHERE reason IS NULL),
checked_returns AS (
    SELECT r.src_row, r.return_id, r.order_item_id, q.units AS qty_returned, d.month_first AS return_date, r.return_note,
        CASE WHEN row_number() OVER (PARTITION BY r.return_id ORDER BY r.src_row) > 1 THEN 'doublon return_id'
             WHEN q.units IS NULL THEN 'qty_returned non numerique'
             WHEN l.order_item_id IS NULL THEN 'order_item_id orphelin'
             WHEN d.month_first IS NULL THEN 'return_date invalide' END AS reason
    FROM returns r
    LEFT JOIN numbers q ON q.raw = r.qty_returned
    LEFT JOIN dates d ON d.raw = r.return_date
    LEFT JOIN clean_lines l ON l.order_item_id = r.order_item_id
),
clean_returns AS (SELECT * EXCLUDE (reason) FROM checked_returns WHERE reason IS NULL),
verdicts AS (
    SELECT 'customers' AS source, src_row, customer_id AS business_key, reason FROM checked_customers
    UNION ALL SELECT 'customer_changes', src_row, customer_id, reason FROM checked_changes
    UNION ALL SELECT 'products', src_row, product_id, reason FROM checked_products
    UNION ALL SELECT 'orders', src_row, order_id, reason FROM checked_orders
    UNION ALL SELECT 'order_items', src_row, order_item_id, reason FROM checked_lines
    UNION ALL SELECT 'returns', src_row, return_id, reason FROM checked_returns
),
rejects AS (SELECT * FROM verdicts WHERE reason IS NOT NULL)

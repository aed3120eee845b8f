-- The dimensions, the fact and the mart, from the clean tables.
dim_customer AS (
    SELECT row_number() OVER (ORDER BY c.src_row, v.is_change, v.valid_from, v.origin_row) AS customer_sk,
        c.customer_id, c.full_name, c.email, c.country, c.signup_date, v.segment, v.valid_from,
        coalesce(lead(v.valid_from) OVER history - 1, DATE '9999-12-31') AS valid_to,
        (lead(v.valid_from) OVER history IS NULL)::INTEGER AS is_current,
        (row_number() OVER history)::INTEGER AS version_no, v.is_change, v.origin_row
    FROM clean_customers c
    JOIN (
        SELECT src_row AS customer_row, false AS is_change, DATE '1900-01-01' AS valid_from, src_row AS origin_row, segment
        FROM clean_customers
        UNION ALL
        SELECT c.src_row, true, h.change_date, h.src_row, h.new_segment
        FROM clean_changes h JOIN clean_customers c USING (customer_id)
    ) v ON v.customer_row = c.src_row
    WINDOW history AS (PARTITION BY c.src_row ORDER BY v.is_change, v.valid_from, v.origin_row)
),
dim_date AS (
    SELECT day::DATE AS order_date, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
        strftime(day, '%Y-%m') AS year_month, quarter(day)::INTEGER AS quarter
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day FROM clean_orders)
),
fact AS (
    SELECT l.order_item_id, l.order_id, o.customer_id, c.customer_sk, c.segment AS segment_at_order, l.product_id,
        o.order_date, o.channel, l.quantity,
        trunc(least(trunc(coalesce(r.claimed, 0))::DECIMAL(30, 3), l.quantity))::BIGINT AS qty_returned,
        l.discount_pct, l.unit_price, coalesce(p.unit_cost, 0)::DECIMAL(14, 4) AS unit_cost,
        l.quantity::DECIMAL(19, 3) * l.unit_price AS montant_brut,
        montant_brut * (1 - l.discount_pct) AS montant_net,
        qty_returned * l.unit_price::DECIMAL(19, 4) AS montant_retourne,
        montant_net - montant_retourne AS montant_net_de_retours,
        l.quantity::DECIMAL(19, 3) * coalesce(p.unit_cost, 0) AS cout_total,
        montant_net_de_retours - cout_total AS marge,
        l.price_filled, p.unit_cost IS NULL AS cost_unknown, l.src_row AS line_row,
        strftime(o.order_date, '%Y-%m') AS year_month,
        year(o.order_date) || '-Q' || quarter(o.order_date) AS year_quarter
    FROM clean_lines l
    JOIN clean_orders o ON o.order_id = l.order_id AND o.status = 'completed'
    JOIN clean_products p ON p.product_id = l.product_id
    LEFT JOIN dim_customer c ON c.customer_id = o.customer_id AND o.order_date BETWEEN c.valid_from AND c.valid_to
    LEFT JOIN (SELECT order_item_id, sum(qty_returned) AS claimed FROM clean_returns GROUP BY ALL) r
        ON r.order_item_id = l.order_item_id
),
mart AS (
    SELECT year_month, sum(montant_net_de_retours) AS ca_net, sum(marge) AS marge,
        sum(quantity) AS qte_vendue, sum(qty_returned)::BIGINT AS qte_retournee
    FROM fact GROUP BY ALL
),
daily AS (
    SELECT order_date, count(*) AS fact_rows, sum(qty_returned)::BIGINT AS qty_returned,
        sum(montant_net_de_retours) AS ca_net
    FROM fact GROUP BY ALL
)

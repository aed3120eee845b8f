-- The raw tables, and how each distinct label, number and date in them is read.
customers AS (SELECT {{present_values}} FROM customers_raw),
customer_changes AS (SELECT {{present_values}} FROM customer_changes_raw),
products AS (SELECT {{present_values}} FROM products_raw),
orders AS (SELECT {{present_values}} FROM orders_raw),
order_items AS (SELECT {{present_values}} FROM order_items_raw),
returns AS (SELECT {{present_values}} FROM returns_raw),
order_fixes AS (SELECT {{present_values}} FROM order_fixes_raw),
labels AS (
    SELECT raw, nullif(regexp_replace(raw, {{white_space}}, '', 'g'), '') AS stripped,
        lower(stripped) AS lowered,
        array_to_string(list_transform(
            regexp_extract_all(stripped, '\pL+|\PL+'),
            lambda run: CASE WHEN regexp_matches(run, '^\pL') THEN upper(run[1]) || lower(run[2:]) ELSE run END
        ), '') AS titled
    FROM (
        SELECT unnest([full_name, country, segment, email]) AS raw FROM customers
        UNION SELECT new_segment FROM customer_changes
        UNION SELECT category FROM products
        UNION SELECT unnest([status, channel]) FROM orders
        UNION SELECT unnest([status, channel]) FROM order_fixes
    )
),
numbers AS (
    SELECT raw,
        nullif(regexp_extract(raw, '^[\s\x0b]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\x0b]*$', 1), '') AS digits,
        TRY_CAST(digits AS DECIMAL(12, 3)) AS units,
        TRY_CAST(digits AS DECIMAL(14, 4)) AS price,
        TRY_CAST(digits AS DECIMAL(7, 4)) AS fraction
    FROM (
        SELECT unnest([unit_cost, list_price]) AS raw FROM products
        UNION SELECT unnest([quantity, unit_price, discount_pct]) FROM order_items
        UNION SELECT qty_returned FROM returns
    )
),
date_parts AS (
    SELECT raw, regexp_extract(
        regexp_replace(raw, {{white_space}}, '', 'g'),
        '(?s)^(\d+)([-/.])(\d\d?)([-/.])(\d+)(?:[ T]\d\d:.*)?$', ['a', 'mark', 'b', 'same_mark', 'c']
    ) AS p
    FROM (
        SELECT signup_date AS raw FROM customers
        UNION SELECT change_date FROM customer_changes
        UNION SELECT order_date FROM orders
        UNION SELECT order_date FROM order_fixes
        UNION SELECT return_date FROM returns
    )
),
date_orders AS (
    SELECT raw,
        CASE WHEN length(p.a) = 4 AND length(p.c) <= 2 AND p.a BETWEEN '1678' AND '2261'
            THEN TRY_CAST(p.a || '-' || p.b || '-' || p.c AS DATE) END AS ymd,
        length(p.c) = 4 AND length(p.a) <= 2 AND p.c BETWEEN '1678' AND '2261' AS year_last,
        CASE WHEN year_last THEN TRY_CAST(p.c || '-' || p.a || '-' || p.b AS DATE) END AS mdy,
        CASE WHEN year_last THEN TRY_CAST(p.c || '-' || p.b || '-' || p.a AS DATE) END AS dmy
    FROM date_parts
    WHERE p.mark = p.same_mark
),
dates AS (
    SELECT raw, coalesce(ymd, mdy, dmy) AS month_first, coalesce(ymd, dmy, mdy) AS day_first FROM date_orders
)

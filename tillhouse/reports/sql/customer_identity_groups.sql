WITH RECURSIVE accounts AS (
    WITH {{cleaning}}
    SELECT c.*, lowered, count(*) OVER (PARTITION BY lowered) AS holders
    FROM clean_customers c LEFT JOIN labels ON raw = email WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.src_row AS a, b.src_row AS b FROM accounts a JOIN accounts b USING (lowered) WHERE a.holders <= 10
    UNION SELECT a.src_row, b.src_row FROM accounts a JOIN accounts b USING (full_name, country, signup_date)
),
reach (start, node) AS (
    SELECT src_row, src_row FROM accounts
    UNION SELECT start, b FROM reach JOIN links ON a = node
)
SELECT s.customer_id, arg_min(n.customer_id, n.src_row) AS main_customer_id, count(*) AS group_size
FROM reach JOIN accounts s ON s.src_row = start JOIN accounts n ON n.src_row = node
GROUP BY ALL

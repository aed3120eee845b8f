WITH {{star}}
SELECT count(*) AS versions, count(DISTINCT customer_id) AS customers,
    count(DISTINCT customer_id) FILTER (is_change) AS changed_customers,
    coalesce(max(version_no), 0)::BIGINT AS max_versions,
    count(*) FILTER (valid_to < valid_from) AS empty_versions,
    count(*) FILTER (is_change AND segment IS NOT DISTINCT FROM previous) AS unchanged_versions,
    count(*) FILTER (segment IS NULL) AS null_segment_versions,
    count(*) FILTER (is_change AND valid_from < signup_date) AS before_signup_versions
FROM (SELECT *, lag(segment) OVER (ORDER BY customer_sk) AS previous FROM dim_customer)

WITH {{star}}
SELECT * EXCLUDE (version_no, is_change, origin_row) FROM dim_customer

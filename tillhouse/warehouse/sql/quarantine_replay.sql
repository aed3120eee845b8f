WITH earlier AS (WITH {{early_sources}}, {{cleaning}} SELECT * FROM rejects),
{{cleaning}}
SELECT source, src_row, coalesce(a.business_key, b.business_key) AS business_key,
    b.reason AS reason_before, a.reason AS reason_after,
    CASE WHEN a.reason IS NULL THEN 'released' WHEN b.reason IS NULL THEN 'new' ELSE 'still_rejected' END AS outcome
FROM earlier b FULL JOIN rejects a USING (source, src_row)

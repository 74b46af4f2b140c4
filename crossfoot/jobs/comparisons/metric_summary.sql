WITH {{order_verdicts}}
SELECT
    source_field,
    target_field,
    {{verdict_counts}},
    count(*) FILTER (is_exception) AS exception_keys,
    failed_keys = 0 AS passed
FROM pairs LEFT JOIN verdicts ON metric = source_field
GROUP BY source_field, target_field

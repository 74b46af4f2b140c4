(
    WITH {{profit_verdicts}},
    keys AS (SELECT key, presence, bool_and(passed) AS passed FROM judged GROUP BY ALL)
    SELECT 'profit' AS case_name, 'key' AS unit, {{verdict_counts}}, failed_keys = 0 AS passed
    FROM keys
)
UNION ALL
(
    WITH {{units_and_stock}}
    SELECT 'units_and_stock', 'key_metric', {{verdict_counts}}, failed_keys = 0 FROM units_and_stock
)

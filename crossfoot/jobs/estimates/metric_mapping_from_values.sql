WITH {{order_verdicts}}
SELECT
    s.metric AS source_field,
    target_field,
    avg((abs(s.total - t.total) <= 0.01)::INTEGER) AS agreement,
    count(*) AS evidence_keys
FROM source_sums AS s
JOIN target_sums AS t ON s.k IS NOT DISTINCT FROM t.k
JOIN pairs ON t.metric = pairs.source_field
WHERE s.total IS NOT NULL AND t.total IS NOT NULL AND (s.total <> 0 OR t.total <> 0)
GROUP BY s.metric, target_field
QUALIFY row_number() OVER (PARTITION BY s.metric ORDER BY agreement DESC, target_field) = 1

WITH {{profit_verdicts}},
loaded_once AS (
    WITH target AS (
        SELECT DISTINCT {{settlement_key}} AS k, * EXCLUDE loaded_at FROM wh_settlement
    ),
    {{verdicts}}
    SELECT key AS once_key, metric AS once_metric, target_value AS once FROM judged
)
SELECT
    key.*,
    metric,
    {{sums}},
    CASE
        WHEN presence <> 'both' THEN presence
        WHEN diff IS NULL THEN 'null_value'
        WHEN diff <= 0.05 THEN 'rounding'
        WHEN abs(source_value + target_value) <= 0.01 THEN 'sign_flip'
        WHEN abs(source_value - 100 * target_value) <= 0.01 THEN 'unit_scale'
        WHEN abs(target_value - 100 * source_value) <= 0.01 THEN 'unit_scale'
        WHEN abs(source_value - target_value * source_rows) <= 0.01 THEN 'repeated_source'
        WHEN abs(source_value - once) <= 0.01 THEN 'repeated_load'
        ELSE 'unexplained'
    END AS cause
FROM judged LEFT JOIN loaded_once ON key IS NOT DISTINCT FROM once_key AND metric = once_metric
WHERE NOT passed

WITH {{order_verdicts}},
tried AS (SELECT *, unnest([0, 1, 5, 100, 1000, 10000]) AS tolerance_cents FROM verdicts)
SELECT
    metric,
    tolerance_cents,
    count(*) AS total_keys,
    count(*) - count(*) FILTER (
        presence = 'both'
        AND (diff * 100 <= tolerance_cents OR (source_value IS NULL AND target_value IS NULL))
    ) AS failed_keys,
    count(*) FILTER (presence <> 'both' OR (source_value IS NULL) <> (target_value IS NULL))
        AS uncomparable_keys
FROM tried
GROUP BY metric, tolerance_cents

WITH {{profit_verdicts}},
ratios AS (
    SELECT
        sid,
        target_value::TEXT::DOUBLE / source_value::TEXT::DOUBLE AS ratio,
        median(ratio) OVER (PARTITION BY sid) AS factor
    FROM sales
    WHERE sid IS NOT NULL AND source_value <> 0 AND target_value <> 0
)
SELECT
    sid,
    count(*) AS key_count,
    factor,
    avg(abs(ratio - factor)) AS fit_error,
    round(factor, 6) NOT BETWEEN 0.98 AND 1.02 AS rescaled
FROM ratios
GROUP BY sid, factor
HAVING count(*) >= 5

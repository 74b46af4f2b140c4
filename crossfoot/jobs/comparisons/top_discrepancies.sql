WITH {{profit_verdicts}}
SELECT
    metric,
    row_number() OVER (
        PARTITION BY metric
        ORDER BY round(diff_rate, 9) DESC NULLS LAST, passed, sid, msku, report_month
    )::INTEGER AS place,
    sid, msku, report_month, {{sums}}, diff_rate, passed
FROM verdicts
QUALIFY place <= 100

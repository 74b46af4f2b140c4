WITH {{profit_verdicts}}
SELECT
    metric,
    row_number() OVER (PARTITION BY metric ORDER BY passed, sid, msku, report_month) AS place,
    sid, msku, report_month, {{sums}}, diff::TEXT::DOUBLE AS diff, passed
FROM verdicts

WITH {{dated_sales}}
SELECT
    a.sid, a.msku, a.report_month,
    b.report_month AS next_month,
    a.gap::TEXT::DOUBLE AS gap,
    b.gap::TEXT::DOUBLE AS next_gap
FROM dated AS a
JOIN dated AS b
    ON a.sid IS NOT DISTINCT FROM b.sid
    AND a.msku IS NOT DISTINCT FROM b.msku
    AND b.month = a.month + INTERVAL 1 MONTH
WHERE abs(a.gap) > 1 AND abs(a.gap + b.gap) <= 0.01

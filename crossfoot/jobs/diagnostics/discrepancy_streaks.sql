WITH {{dated_sales}},
failing AS (
    SELECT
        *,
        month - to_months((row_number() OVER (PARTITION BY sid, msku ORDER BY month))::INT) AS run
    FROM dated
    WHERE NOT passed
)
SELECT
    sid,
    msku,
    min(report_month) AS first_month,
    max(report_month) AS last_month,
    count(*)::INTEGER AS month_count,
    sum(abs(gap))::TEXT::DOUBLE AS gross_diff
FROM failing
GROUP BY sid, msku, run
HAVING count(*) > 1

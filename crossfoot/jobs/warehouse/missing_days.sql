WITH gaps AS (
    SELECT
        sid,
        report_date + 1 AS first_missing,
        lead(report_date) OVER (PARTITION BY sid ORDER BY report_date) - 1 AS last_missing
    FROM (SELECT DISTINCT sid, report_date FROM wh_ad_daily)
    WHERE sid IS NOT NULL AND report_date IS NOT NULL
    QUALIFY last_missing >= first_missing
)
SELECT
    gaps.*,
    (last_missing - first_missing + 1)::INTEGER AS missing_days,
    count(DISTINCT report_date)::INTEGER AS traffic_days
FROM gaps
LEFT JOIN wh_traffic AS t ON t.sid = gaps.sid AND report_date BETWEEN first_missing AND last_missing
GROUP BY ALL

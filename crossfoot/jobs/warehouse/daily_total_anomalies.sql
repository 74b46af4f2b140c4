WITH days AS (
    SELECT sid, report_date, sum(cost)::DECIMAL(30, 6) AS total
    FROM wh_ad_daily
    WHERE sid IS NOT NULL AND report_date IS NOT NULL AND cost IS NOT NULL
    GROUP BY ALL
),
medians AS (SELECT sid, median(total) AS middle FROM days GROUP BY sid HAVING count(*) >= 14),
distances AS (SELECT *, total - middle AS distance FROM days JOIN medians USING (sid)),
spreads AS (SELECT sid, median(abs(distance)) AS usual FROM distances GROUP BY sid)
SELECT
    sid,
    report_date,
    total::TEXT::DOUBLE AS daily_cost,
    middle::TEXT::DOUBLE AS median_cost,
    usual::TEXT::DOUBLE AS spread,
    (distance * 100)::TEXT::DOUBLE / (usual * 100)::TEXT::DOUBLE AS score
FROM distances JOIN spreads USING (sid)
WHERE usual > 0 AND abs(distance) > 6 * usual

WITH {{profit_verdicts}},
countries AS (
    SELECT
        sid::VARCHAR AS sid,
        upper(coalesce(nullif(country, ''), nullif(country_code, ''))) AS country
    FROM shop_records
    QUALIFY record_id = min(record_id) OVER (PARTITION BY shop_records.sid)
),
located AS (FROM sales LEFT JOIN countries USING (sid))
SELECT
    CASE grouping(country, sid, report_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'shop' WHEN 3 THEN 'country' ELSE 'all'
    END AS grain,
    country, sid, report_month,
    count(*) AS total_keys,
    count(*) FILTER (NOT passed) AS failed_keys,
    sum(gap)::TEXT::DOUBLE AS net_diff,
    sum(abs(gap))::TEXT::DOUBLE AS gross_diff
FROM located
GROUP BY ROLLUP (country, sid, report_month)

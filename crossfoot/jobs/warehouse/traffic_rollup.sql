SELECT
    sid,
    asin,
    strftime(report_date, '%Y-%m') AS report_month,
    report_date AS latest_date,
    cate_rank,
    avg_star,
    reviews_count,
    (sum(COLUMNS('^(sessions|page_views)_')) OVER (PARTITION BY sid, asin, report_month))::BIGINT
FROM wh_traffic
WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sid, asin, report_month ORDER BY {{latest_traffic_first}}
) = 1

SELECT sid, asin, report_date, cate_rank, avg_star, reviews_count
FROM wh_traffic
WHERE sid IS NOT NULL AND asin IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sid, asin ORDER BY {{latest_traffic_first}}) = 1

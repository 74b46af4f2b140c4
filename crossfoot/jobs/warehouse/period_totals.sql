SELECT
    report,
    sid,
    sum(COLUMNS(['cost', 'sales_amount']))::DECIMAL(28, 2),
    sum(COLUMNS(['impressions', 'click_count', 'order_count', 'same_orders']))::BIGINT,
    sum(same_sales)::DECIMAL(28, 2) AS same_sales,
    sum(COLUMNS(['units', 'same_units']))::BIGINT,
    '2026-06-01 - 2026-06-30' AS report_date
FROM wh_ad_daily AS w
WHERE sid IN (SELECT sid FROM shop_records) AND w.report_date BETWEEN '2026-06-01' AND '2026-06-30'
GROUP BY report, sid

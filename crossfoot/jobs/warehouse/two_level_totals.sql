SELECT
    sid,
    asin,
    strftime(report_date, '%Y-%m') AS report_month,
    count(DISTINCT (msku, fnsku)) AS sku_count,
    sum(order_units)::BIGINT AS order_units,
    sum(COLUMNS('^order_.*(amount|discount)$')),
    sum(COLUMNS(['order_count', 'b2b_units']))::BIGINT,
    sum(COLUMNS(['b2b_sales_amount', 'order_gross_profit'])),
    sum(COLUMNS(['return_count', 'ad_impressions', 'ad_clicks']))::BIGINT,
    sum(COLUMNS(['ad_cost', 'ad_sales_amount'])),
    sum(ad_order_count)::BIGINT AS ad_order_count,
    sum(COLUMNS('^(sp|sb|sbv|sd)_'))
FROM wh_order_daily
GROUP BY ALL

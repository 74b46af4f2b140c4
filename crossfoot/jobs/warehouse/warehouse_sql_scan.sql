SELECT sid, asin, report_date, order_units, order_sales_amount
FROM wh_order_daily
WHERE sid IN (SELECT sid FROM shop_records) AND report_date BETWEEN '2026-06-01' AND '2026-06-30'

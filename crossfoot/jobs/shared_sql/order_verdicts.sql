{{monthly_products}},
pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_order_daily'),
source AS (SELECT struct_pack(sid, asin, report_month) AS k, * FROM products),
target AS (SELECT struct_pack(sid, asin, report_month) AS k, * FROM daily_orders),
{{verdicts}}

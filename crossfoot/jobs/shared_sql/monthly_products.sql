products AS (
    SELECT
        * REPLACE (if(coalesce(sid, '') = '' AND len(sids) = 1, sids[1]::VARCHAR, sid) AS sid),
        strftime(start_date, '%Y-%m') AS report_month
    FROM api_product_rows
),
daily_orders AS (
    SELECT * REPLACE (sid::VARCHAR AS sid), strftime(report_date, '%Y-%m') AS report_month
    FROM wh_order_daily
)

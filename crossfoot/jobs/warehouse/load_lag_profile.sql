WITH loads(table_name, sid, day, loaded_at) AS (
    SELECT 'wh_ad_daily', sid, report_date, loaded_at FROM wh_ad_daily
    UNION ALL SELECT 'wh_settlement', sid, settlement_date, loaded_at FROM wh_settlement
    UNION ALL SELECT 'wh_order_daily', sid, report_date, loaded_at FROM wh_order_daily
    UNION ALL SELECT 'wh_traffic', sid, report_date, loaded_at FROM wh_traffic
),
lags AS (
    SELECT
        table_name,
        sid,
        strftime(day, '%Y-%m') AS report_month,
        (loaded_at::DATE - day)::INTEGER AS lag_days,
        cume_dist() OVER (PARTITION BY table_name, report_month ORDER BY lag_days) AS share
    FROM loads
    WHERE day IS NOT NULL
)
SELECT
    table_name, report_month, lag_days,
    count(*) AS row_count,
    count(DISTINCT sid) AS shop_count,
    max(share) AS loaded_share
FROM lags
GROUP BY ALL

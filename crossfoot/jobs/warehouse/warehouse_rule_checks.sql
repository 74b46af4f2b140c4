WITH shops AS (SELECT sid FROM shop_records WHERE sid IS NOT NULL),
outcomes(table_name, rule_name, sid, holds) AS (
    SELECT 'wh_traffic', 'sessions', sid, sessions_total = sessions_browser + sessions_mobile
    FROM wh_traffic
    UNION ALL
    SELECT 'wh_traffic', 'page_views', sid,
        page_views_total = page_views_browser + page_views_mobile
    FROM wh_traffic
    UNION ALL
    SELECT 'wh_order_daily', 'net_sales', sid,
        abs(order_net_sales_amount - order_sales_amount - order_promotion_discount) <= 0.01
    FROM wh_order_daily
    UNION ALL
    SELECT 'wh_order_daily', 'ad_cost', sid,
        abs(ad_cost - sp_ad_cost - sb_ad_cost - sbv_ad_cost - sd_ad_cost) <= 0.01
    FROM wh_order_daily
    UNION ALL
    SELECT 'wh_stock', 'reserved', sid,
        afn_reserved_quantity
            = reserved_fc_transfers + reserved_fc_processing + reserved_customerorders
    FROM wh_stock
    UNION ALL SELECT 'wh_traffic', 'known_shop', sid, sid IN (FROM shops) FROM wh_traffic
    UNION ALL SELECT 'wh_order_daily', 'known_shop', sid, sid IN (FROM shops) FROM wh_order_daily
    UNION ALL SELECT 'wh_stock', 'known_shop', sid, sid IN (FROM shops) FROM wh_stock
)
SELECT
    table_name,
    rule_name,
    count(holds) AS checked_rows,
    count(*) - count(holds) AS skipped_rows,
    count(*) FILTER (NOT holds) AS violating_rows,
    count(DISTINCT sid) FILTER (NOT holds) AS violating_shops
FROM outcomes
GROUP BY ALL

WITH ranked AS (
    SELECT
        struct_pack(
            sid, report, report_date, campaign_id, ad_group_id, keyword_id, target_id, search_query
        ) AS key,
        (cost, sales_amount, impressions, click_count, order_count, same_orders, same_sales, units,
            same_units) AS figures,
        cost,
        loaded_at,
        row_number() OVER (PARTITION BY key ORDER BY loaded_at DESC, cost DESC NULLS LAST) AS place
    FROM wh_ad_daily
),
grouped AS (
    SELECT
        key,
        count(*) AS row_count,
        CASE
            WHEN count(DISTINCT figures) > 1 THEN 'restated'
            ELSE if(count(DISTINCT loaded_at) > 1, 'reloaded', 'identical')
        END AS duplicate_kind,
        coalesce(sum(cost) FILTER (place > 1), 0)::DECIMAL(28, 2) AS excess_cost
    FROM ranked
    GROUP BY key
)
SELECT key.*, row_count, duplicate_kind, excess_cost FROM grouped WHERE row_count > 1

WITH marked AS (
    SELECT
        *,
        lower(trim(sponsored_type, {{white_space}})) = 'sp'
            AND trim(profile_id, {{white_space}}) <> '' AS clean
    FROM api_ad_rows
)
SELECT
    report, start_date, metric,
    count(*) AS raw_rows,
    count(*) FILTER (clean) AS clean_rows,
    count(raw) FILTER (clean) AS filled_rows,
    count(*) FILTER (clean AND {{is_number}}) AS numeric_rows
FROM marked UNPIVOT INCLUDE NULLS (raw FOR metric IN (
    spends, sales_amount, impressions, click_count, order_count,
    direct_orders, direct_sales, ad_units, direct_units
))
GROUP BY ALL

{{delivered}},
periods(report, first_day) AS (VALUES ('search_term', DATE '2026-07-01')),
ad_records AS (
    SELECT
        (response_id, record_no)::VARCHAR AS record_id,
        account_id,
        feed AS report,
        try_cast(arguments AS JSON) ->> '$.profile_ids[*]' AS request_profile_ids,
        unnest(json_transform(record, '{
            "sid": "VARCHAR", "profile_id": "VARCHAR", "sponsored_type": "VARCHAR",
            "spends": "VARCHAR", "sales_amount": "VARCHAR", "impressions": "VARCHAR",
            "click_count": "VARCHAR", "order_count": "VARCHAR", "direct_orders": "VARCHAR",
            "direct_sales": "VARCHAR", "ad_units": "VARCHAR", "direct_units": "VARCHAR"
        }'))
    FROM delivered
    WHERE feed = 'search_term'
),
{{ad_case}}

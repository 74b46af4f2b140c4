WITH pairs(source_field, target_field) AS (VALUES ('spends', 'cost')),
source AS (
    SELECT
        {
            'report': report,
            'report_month': strftime(start_date, '%Y-%m'),
            'campaign_id': campaign_id,
            'ad_group_id': ad_group_id,
            'target_key': coalesce(nullif(target_id, ''), keyword_id),
            'search_query': search_query
        } AS k,
        spends
    FROM api_ad_rows
    WHERE lower(trim(sponsored_type, {{white_space}})) = 'sp'
        AND trim(profile_id, {{white_space}}) <> ''
),
target AS (
    SELECT
        {
            'report': report,
            'report_month': strftime(report_date, '%Y-%m'),
            'campaign_id': campaign_id::VARCHAR,
            'ad_group_id': ad_group_id::VARCHAR,
            'target_key': coalesce(target_id, keyword_id)::VARCHAR,
            'search_query': search_query
        } AS k,
        cost
    FROM wh_ad_daily AS w
    WHERE EXISTS (
        FROM source AS s
        WHERE s.k.report = w.report AND s.k.report_month = strftime(w.report_date, '%Y-%m')
    )
),
{{verdicts}}
SELECT key.*, {{sums}}, presence, diff::TEXT::DOUBLE AS diff FROM judged WHERE NOT passed

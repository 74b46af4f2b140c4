WITH pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_ad_daily'),
source AS (
    SELECT struct_pack(report, period := strftime(start_date, '%Y-%m'), campaign_id) AS k, *
    FROM api_ad_rows
    WHERE lower(trim(sponsored_type, {{white_space}})) = 'sp'
),
target AS (
    SELECT
        {
            'report': report,
            'period': coalesce(strftime(report_date, '%Y-%m'), 'unknown_period'),
            'campaign_id': campaign_id::VARCHAR
        } AS k,
        *
    FROM wh_ad_daily
),
{{verdicts}}
SELECT
    report, metric, period,
    row_number() OVER (
        PARTITION BY report, metric, period
        ORDER BY round(diff_rate, 9) DESC NULLS LAST, passed, campaign_id
    ) AS place,
    campaign_id, {{sums}}, diff::TEXT::DOUBLE AS diff, diff_rate
FROM verdicts

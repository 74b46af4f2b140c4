-- The ad case for each report and period in "periods", on the records in "ad_records".
{{enriched}},
pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_ad_daily'),
labelled AS (SELECT *, first_day || ' - ' || last_day(first_day) AS label FROM periods),
source AS (
    SELECT {'report': report, 'sid': sid, 'report_date': label} AS k, enriched.*
    FROM enriched JOIN labelled USING (report)
    WHERE lower(trim(sponsored_type, {{white_space}})) = 'sp'
        AND trim(profile_id, {{white_space}}) <> ''
),
reported AS (SELECT report, trim(sid, {{white_space}}) AS shop FROM source),
target AS (
    SELECT {'report': report, 'sid': sid::VARCHAR, 'report_date': label} AS k, w.*
    FROM wh_ad_daily AS w JOIN labelled USING (report)
    WHERE report_date BETWEEN first_day AND last_day(first_day)
        AND sid IN (SELECT sid FROM shop_records)
        AND EXISTS (FROM reported AS r WHERE r.report = w.report AND shop = w.sid::VARCHAR)
),
{{verdicts}}

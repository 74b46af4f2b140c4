periods(report, first_day) AS (
    VALUES ('keyword', DATE '2026-06-01'), ('targeting', DATE '2026-07-01')
),
ad_records AS (
    SELECT api_ad_rows.* FROM api_ad_rows JOIN periods USING (report) WHERE start_date = first_day
),
{{ad_case}}

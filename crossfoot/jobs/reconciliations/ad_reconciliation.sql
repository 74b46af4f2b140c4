WITH {{unpacked_ad_cases}}
SELECT report, sid, report_date, {{verdict_columns}} FROM verdicts

WITH {{traffic_case}}
SELECT sid, asin, report_date, {{verdict_columns}} FROM verdicts

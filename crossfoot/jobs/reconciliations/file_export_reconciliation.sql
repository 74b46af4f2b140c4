WITH {{profit_verdicts}}
SELECT sid, msku, report_month, {{verdict_columns}} FROM verdicts

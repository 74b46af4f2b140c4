WITH {{order_verdicts}}
SELECT DISTINCT sid, asin, report_month, presence, presence = 'both' AS passed FROM verdicts

WITH {{stock_case}}
SELECT sid, msku, fnsku, {{verdict_columns}} FROM verdicts

WITH {{units_and_stock}}
SELECT sid, asin, msku, fnsku, report_month, {{verdict_columns}} FROM units_and_stock

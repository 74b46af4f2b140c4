{'sid': sid, 'msku': msku, 'report_month': report_date_month}

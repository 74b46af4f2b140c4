{'sid': sid::VARCHAR, 'msku': msku, 'report_month': strftime(settlement_date, '%Y-%m')}

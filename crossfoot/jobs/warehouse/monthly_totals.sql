SELECT sid, msku, strftime(settlement_date, '%Y-%m') AS report_month, {{settlement_sums}}
FROM wh_settlement
GROUP BY ALL

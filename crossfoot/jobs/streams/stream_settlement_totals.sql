SELECT
    sid,
    msku,
    strftime(settlement_date, '%Y-%m') AS report_month,
    count(*) AS row_count,
    {{settlement_sums}}
FROM (SELECT DISTINCT * EXCLUDE loaded_at FROM wh_settlement WHERE settlement_date IS NOT NULL)
GROUP BY ALL

WITH reported AS (
    SELECT
        trim(sid, {{white_space}}) AS shop,
        trim(report_date_month, {{white_space}}) AS month,
        trim(msku, {{white_space}}) AS sku
    FROM api_profit_rows
),
settlements AS (
    SELECT
        *, strftime(settlement_date, '%Y-%m') AS report_month, trim(msku, {{white_space}}) AS item
    FROM wh_settlement
),
reasoned AS (
    SELECT
        *,
        CASE
            WHEN sid IS NULL OR report_month IS NULL OR coalesce(item, '') IN ('', '-')
                THEN 'bad_key'
            WHEN NOT EXISTS (FROM shop_records AS s WHERE s.sid = w.sid) THEN 'unauthorised_shop'
            WHEN NOT EXISTS (FROM reported WHERE shop = w.sid::VARCHAR AND month = report_month)
                THEN 'shop_not_in_source'
            WHEN NOT EXISTS (
                FROM reported WHERE shop = w.sid::VARCHAR AND month = report_month AND sku = item
            ) THEN 'item_not_in_source'
        END AS reason
    FROM settlements AS w
)
SELECT
    sid, report_month, reason,
    count(*) AS row_count,
    sum(settlement_sales_amount)::DECIMAL(28, 2) AS sales_amount
FROM reasoned
WHERE reason IS NOT NULL
GROUP BY ALL

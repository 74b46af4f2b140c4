period(first_day, label) AS (VALUES (DATE '2026-06-01', '2026-06-01 - 2026-06-30')),
{{product_source}},
pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_order_daily'),
days AS (
    SELECT *, trim(asin, {{white_space}}) AS item
    FROM wh_order_daily JOIN period ON report_date BETWEEN first_day AND last_day(first_day)
),
target AS (
    SELECT {'sid': sid::VARCHAR, 'asin': asin, 'report_date': label} AS k, *
    FROM days AS w
    WHERE EXISTS (FROM source AS s WHERE s.shop = w.sid::VARCHAR AND s.item = w.item)
),
{{verdicts}}

period(first_day, label) AS (VALUES (DATE '2026-07-01', '2026-07-01 - 2026-07-31')),
{{product_source}},
pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_traffic'),
days AS (
    SELECT
        *,
        trim(asin, {{white_space}}) AS item,
        row_number() OVER (PARTITION BY sid, asin ORDER BY {{latest_traffic_first}}) = 1 AS latest
    FROM wh_traffic JOIN period ON report_date BETWEEN first_day AND last_day(first_day)
),
target AS (
    SELECT
        {'sid': sid::VARCHAR, 'asin': asin, 'report_date': label} AS k,
        * REPLACE (
            if(latest, cate_rank, NULL) AS cate_rank,
            if(latest, avg_star, NULL) AS avg_star,
            if(latest, reviews_count, NULL) AS reviews_count
        )
    FROM days AS w
    WHERE EXISTS (FROM source AS s WHERE s.shop = w.sid::VARCHAR AND s.item = w.item)
),
{{verdicts}}

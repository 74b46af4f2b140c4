-- The profit case for each pulled month, on the records chosen by "pulls".
{{clean_profit}}, {{listed}}, {{owners}},
pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_settlement'),
source AS (
    SELECT struct_insert({{profit_key}}, run_month := strftime(start_date, '%Y-%m')) AS k, *
    FROM clean_profit AS p
    WHERE start_date IN (FROM pulls)
        AND EXISTS (FROM owners AS o WHERE o.shop = p.shop AND owner = account_id)
        AND EXISTS (FROM listed AS l WHERE l.shop = p.shop AND listed_msku = item)
),
settlements AS (
    SELECT *, strftime(settlement_date, '%Y-%m') AS month, trim(msku, {{white_space}}) AS item
    FROM wh_settlement
),
target AS (
    SELECT struct_insert({{settlement_key}}, run_month := month) AS k, *
    FROM settlements AS w
    WHERE EXISTS (
        FROM source AS s WHERE s.shop = w.sid::VARCHAR AND s.item = w.item AND s.k.run_month = month
    )
),
{{verdicts}}

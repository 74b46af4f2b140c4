WITH {{clean_profit}},
pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_settlement'),
source AS (
    SELECT struct_insert({{profit_key}}, account_id := account_id) AS k, * FROM clean_profit
),
target AS (
    SELECT struct_insert({{settlement_key}}, account_id := account_id) AS k, *
    FROM wh_settlement
    JOIN (SELECT DISTINCT account_id, shop, item FROM clean_profit)
        ON shop = sid::VARCHAR AND item = trim(msku, {{white_space}})
),
{{verdicts}},
keys AS (
    SELECT account_id, sid, msku, report_month, presence, bool_and(passed) AS passed
    FROM verdicts
    GROUP BY ALL
)
SELECT account_id, {{verdict_counts}}, failed_keys = 0 AS passed
FROM (SELECT DISTINCT account_id FROM api_profit_rows) LEFT JOIN keys USING (account_id)
GROUP BY account_id

WITH compact AS (
    SELECT
        msku AS spelling,
        translate(
            regexp_replace(regexp_replace(msku, {{any_white_space}}, '', 'g'), '[-_]', '', 'g'),
            'abcdefghijklmnopqrstuvwxyz',
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
        ) AS cleaned
    FROM (SELECT msku FROM api_profit_rows UNION SELECT msku FROM wh_settlement)
    WHERE cleaned <> ''
),
pairs AS (FROM {{metric_pairs}} WHERE table_name = 'wh_settlement'),
source AS (
    SELECT {{profit_key}} AS k, *
    FROM (SELECT * REPLACE (cleaned AS msku) FROM api_profit_rows JOIN compact ON msku = spelling)
),
target AS (
    SELECT {{settlement_key}} AS k, *
    FROM (SELECT * REPLACE (cleaned AS msku) FROM wh_settlement JOIN compact ON msku = spelling)
),
{{verdicts}}
SELECT sid, msku, report_month, {{verdict_columns}} FROM verdicts

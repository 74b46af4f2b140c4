WITH checked AS (
    SELECT
        *,
        concat_ws(
            ',',
            if(trim(sid, {{white_space}}) NOT IN ('', '-'), NULL, 'sid'),
            if(trim(msku, {{white_space}}) NOT IN ('', '-'), NULL, 'msku'),
            if(trim(report_date_month, {{white_space}}) NOT IN ('', '-'), NULL, 'report_date_month')
        ) AS faults
    FROM api_profit_rows
)
SELECT
    record_id, sid, msku, report_date_month,
    if(faults = '', 'clean', 'rejected') AS status,
    nullif(faults, '') AS bad_keys
FROM checked

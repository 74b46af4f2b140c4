clean_profit AS (
    SELECT *, trim(sid, {{white_space}}) AS shop, trim(msku, {{white_space}}) AS item
    FROM api_profit_rows
    WHERE shop NOT IN ('', '-')
        AND item NOT IN ('', '-')
        AND trim(report_date_month, {{white_space}}) NOT IN ('', '-')
)

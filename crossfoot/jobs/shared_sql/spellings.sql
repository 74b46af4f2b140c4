spellings AS (
    SELECT
        trim(sid, {{white_space}}) AS sid,
        msku,
        trim(msku, {{white_space}}) AS scope_key,
        regexp_replace(lower(msku), {{any_white_space}}, '', 'g') AS match_key,
        count(*) FILTER (is_source) AS source_rows,
        count(*) FILTER (NOT is_source) AS target_rows
    FROM (
        SELECT sid, msku, true AS is_source FROM api_profit_rows
        UNION ALL
        SELECT sid::VARCHAR, msku, false FROM wh_settlement
    )
    GROUP BY ALL
)

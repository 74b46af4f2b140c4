typed_logs AS (
    SELECT
        sheet_id, row_no, team_id, saved_at,
        cells[1] AS case_name, cells[2] AS feed, cells[3] AS table_name,
        cells[4] AS source_field, cells[5] AS target_field, cells[6] AS report_file,
        try_strptime(regexp_extract(cells[7], '^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$'), '%Y.%m.%d')::DATE
            AS query_date,
        try_cast(regexp_extract(cells[8], '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS result_count,
        try_cast(regexp_extract(cells[9], '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS exception_count
    FROM sheet_rows
    WHERE kind = 'run_log' AND row_no > 1
)

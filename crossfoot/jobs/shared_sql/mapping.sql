{{slots}},
logs AS (
    SELECT
        *,
        list_transform(
            cells[2:5], lambda name: regexp_replace(lower(name), {{any_white_space}}, '', 'g')
        ) AS names,
        regexp_extract(cells[6], '[0-9]{4}年[0-9]{1,2}月') AS text,
        {{month_in_text}} AS period
    FROM sheet_rows
    WHERE kind = 'run_log' AND row_no > 1
),
mapping AS (
    SELECT logs.*, slots.sheet_id AS tracker_sheet_id, cell AS tracker_cell
    FROM logs
    LEFT JOIN slots
        ON slots.team_id = logs.team_id
        AND feed = names[1]
        AND table_name = replace(names[2], 'mrat.', 'mart.')
        AND source_field = names[3]
        AND target_field = names[4]
        AND (logs.period IS NULL OR logs.period = slots.period)
    QUALIFY row_number() OVER (
        PARTITION BY logs.sheet_id, logs.row_no ORDER BY slots.sheet_id, slots.row_no, column_no
    ) = 1
)

check_rows AS (
    SELECT
        sheet_id, row_no, team_id, kind, cells[4] AS text,
        last_value(nullif(cells[1], '') IGNORE NULLS) OVER above AS label,
        last_value(nullif(cells[2], '') IGNORE NULLS) OVER above AS ours,
        last_value(nullif(cells[3], '') IGNORE NULLS) OVER above AS theirs
    FROM sheet_rows
    WHERE kind = 'tracker' AND row_no > 1
    WINDOW above AS (PARTITION BY sheet_id ORDER BY row_no)
    UNION ALL
    SELECT sheet_id, row_no, team_id, kind, NULL, cells[1], cells[2], cells[3]
    FROM sheet_rows
    WHERE kind = 'tracker_monthly' AND row_no > 2
),
label_lines AS (
    SELECT
        *,
        list_filter(
            list_transform(string_split(label, chr(10)), lambda line: trim(line, {{white_space}})),
            lambda line: line <> ''
        ) AS lines,
        regexp_extract(label, '(\w+)[\s\pZ]+vs[\s\pZ]+([\w.]+)', ['a', 'b']) AS inline
    FROM check_rows
),
check_names AS (
    SELECT
        *,
        list_filter(range(2, len(lines)), lambda n: lower(lines[n]) = 'vs')[1] AS vs,
        list_transform(
            [coalesce(lines[vs - 1], inline.a), coalesce(lines[vs + 1], inline.b), ours, theirs],
            lambda name: nullif(regexp_replace(lower(name), {{any_white_space}}, '', 'g'), '')
        ) AS names
    FROM label_lines
),
checks AS (
    SELECT
        sheet_id, row_no, team_id, kind, text,
        names[1] AS feed,
        replace(names[2], 'mrat.', 'mart.') AS table_name,
        names[3] AS source_field,
        names[4] AS target_field
    FROM check_names
    WHERE list_count(names) = 4
),
headers AS (
    SELECT sheet_id, row_no, unnest(cells) AS text, generate_subscripts(cells, 1) AS column_no
    FROM sheet_rows
    WHERE kind = 'tracker_monthly' AND row_no IN (1, 2)
),
months AS (SELECT *, {{month_in_text}} AS period FROM headers WHERE row_no = 1),
result_columns AS (
    SELECT
        sheet_id,
        titles.column_no::INTEGER AS column_no,
        arg_max(period, months.column_no) AS period
    FROM headers AS titles JOIN months USING (sheet_id)
    WHERE titles.row_no = 2
        AND contains(regexp_replace(titles.text, {{any_white_space}}, '', 'g'), '查询结果')
        AND months.column_no <= titles.column_no
        AND period IS NOT NULL
    GROUP BY ALL
),
slots AS (
    SELECT
        *,
        if(column_no > 26, chr(64 + (column_no - 1) // 26), '') || chr(65 + (column_no - 1) % 26)
            AS result_column,
        result_column || row_no AS cell
    FROM (
        SELECT
            *,
            5 AS column_no,
            CASE
                WHEN regexp_full_match(text, '[0-9]{5}(\.[0-9]+)?')
                THEN strftime(DATE '1899-12-30' + try_cast(text[:5] AS INTEGER), '%Y-%m')
                ELSE {{month_in_text}}
            END AS period
        FROM checks
        WHERE kind = 'tracker'
        UNION ALL BY NAME
        FROM checks JOIN result_columns USING (sheet_id) WHERE kind = 'tracker_monthly'
    )
)

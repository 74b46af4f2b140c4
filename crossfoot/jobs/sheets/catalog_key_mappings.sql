WITH entries AS (
    SELECT
        *,
        last_value(nullif(cells[1], '') IGNORE NULLS) OVER (PARTITION BY sheet_id ORDER BY row_no)
            AS category,
        string_split_regex(cells[4], '\r?\n') AS lines
    FROM sheet_rows
    WHERE kind = 'catalog' AND row_no > 1
),
keys AS (
    SELECT
        *,
        regexp_extract({{without_notes}}, '[A-Za-z_]\w*') AS target_key,
        regexp_extract(line, 'api:([^)）]*)', 1) AS note,
        regexp_extract(note, '[A-Za-z_]\w*') AS alias
    FROM (SELECT *, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM entries)
)
SELECT
    sheet_id,
    row_no,
    line_no::INTEGER AS line_no,
    if(
        alias = '' OR regexp_matches(note, '[+/]') OR (target_key = 'sid' AND category = 'ads'),
        target_key,
        alias
    ) AS source_key,
    target_key
FROM keys
WHERE target_key NOT IN ('', 'report_date', 'sponsored_type')

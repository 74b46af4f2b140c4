field_lists AS (
    SELECT
        sheet_id,
        row_no,
        unnest(['source', 'target']) AS side,
        unnest(list_transform([cells[3], cells[6]], lambda text: flatten(list_transform(
            string_split_regex(text, '\r?\n'),
            lambda line: regexp_extract_all({{without_notes}}, '[A-Za-z_]\w*')
        )))) AS names
    FROM sheet_rows
    WHERE kind = 'catalog' AND row_no > 1
),
fields AS (
    SELECT
        sheet_id,
        row_no,
        side,
        generate_subscripts(names, 1)::INTEGER AS field_no,
        unnest(names) AS field_name
    FROM field_lists
)

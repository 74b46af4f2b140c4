WITH {{catalog_fields}},
entries AS (
    SELECT
        sheet_id,
        row_no,
        trim(
            last_value(nullif(cells[2], '') IGNORE NULLS)
                OVER (PARTITION BY sheet_id ORDER BY row_no),
            {{white_space}}
        ) AS feed,
        replace(trim(cells[5], {{white_space}}), 'mrat.', 'mart.') AS table_name
    FROM sheet_rows
    WHERE kind = 'catalog' AND row_no > 1
),
cases AS (
    SELECT *, struct_pack(sheet_id, feed, table_name) AS id
    FROM entries
    WHERE feed NOT IN ('', 'shop_list', 'listing') AND table_name <> ''
    QUALIFY row_no = max(row_no) OVER (PARTITION BY sheet_id, feed, table_name)
),
listed AS (
    SELECT id, side, field_name, min(field_no) AS field_no
    FROM cases JOIN fields USING (sheet_id, row_no)
    WHERE field_name NOT IN ('rank_category', 'small_cate_rank', 'small_category_rank_json')
    GROUP BY ALL
),
known AS (
    SELECT s.id, source_field, target_field, 'known' AS paired_by
    FROM listed AS s
    JOIN {{metric_pairs}} ON s.id.table_name = 'mart.' || table_name AND s.field_name = source_field
    JOIN listed AS t ON t.id = s.id AND t.field_name = target_field
    WHERE s.side = 'source' AND t.side = 'target' AND source_field <> target_field
),
not_known AS (
    FROM listed ANTI JOIN known
        ON known.id = listed.id AND field_name = if(side = 'source', source_field, target_field)
),
same AS (SELECT id, field_name FROM not_known GROUP BY ALL HAVING count(*) = 2),
leftovers AS (
    SELECT *, row_number() OVER (PARTITION BY id, side ORDER BY field_no) AS place
    FROM not_known ANTI JOIN same USING (id, field_name)
),
paired AS (
    FROM known
    UNION ALL
    SELECT id, field_name, field_name, 'same_name' FROM same
    UNION ALL
    SELECT id, s.field_name, t.field_name, 'position'
    FROM leftovers AS s JOIN leftovers AS t USING (id, place)
    WHERE s.side = 'source' AND t.side = 'target'
)
SELECT id.*, source_field, target_field, paired_by FROM paired

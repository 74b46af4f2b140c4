WITH {{mapping}},
winners AS (
    SELECT
        tracker_sheet_id,
        tracker_cell,
        sheet_id AS log_sheet_id,
        row_no AS log_row_no,
        concat(
            '查询时间：', cells[7], chr(10),
            '查询结果数量：', regexp_replace(cells[8], '\.0$', ''), chr(10),
            '异常数量：', regexp_replace(cells[9], '\.0$', ''), chr(10),
            regexp_replace(cells[6], '\.xlsx$', '')
        ) AS result_text
    FROM mapping
    QUALIFY row_number() OVER (
        PARTITION BY tracker_sheet_id, tracker_cell
        ORDER BY saved_at DESC, sheet_id DESC, row_no DESC
    ) = 1
)
FROM (SELECT sheet_id AS tracker_sheet_id, cell AS tracker_cell FROM slots)
LEFT JOIN winners USING (tracker_sheet_id, tracker_cell)

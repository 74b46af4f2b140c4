WITH {{mapping}}
SELECT
    sheet_id,
    row_no,
    cells[6] AS report_file,
    period,
    tracker_cell IS NOT NULL AS matched,
    tracker_sheet_id,
    tracker_cell
FROM mapping

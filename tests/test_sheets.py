from datetime import datetime

import pytest
from pyspark.sql import functions as F

from crossfoot.operators import run_logs, trackers
from crossfoot.plans import publishing
from tests.support import rows

SHEET_SCHEMA = "sheet_id bigint, row_no int, team_id bigint, saved_at timestamp_ntz, cells array<string>"
SLOT_SCHEMA = (
    "sheet_id bigint, row_no int, result_column string, team_id bigint, feed string, "
    "table_name string, source_field string, target_field string, period string"
)
TYPOS = {"mrat.": "mart."}


@pytest.fixture
def sheet(frame):
    """Return a factory that builds a sheet for team 1 from rows of cells, including the header."""

    def make_sheet(*sheet_rows, sheet_id=1, day=1):
        saved_at = datetime(2026, 8, day)
        numbered_rows = [
            (sheet_id, row_no, 1, saved_at, cells)
            for row_no, cells in enumerate(sheet_rows, start=1)
        ]
        return frame(SHEET_SCHEMA, *reversed(numbered_rows))

    return make_sheet


def log_row(report="r_2026年7月.xlsx", results="10.0", exceptions="1", field="a"):
    return [
        "case",
        " Feed",
        "MRAT.t",
        field,
        "b",
        report,
        "2026.08.01",
        results,
        exceptions,
    ]


def test_forward_fills_names_but_not_dates(sheet):
    tracker = sheet(
        ["header vs row", "x", "y"],
        [None, "orphan", "b"],
        ["Feed vs mrat.t", "A\xa0", "", "2026-06-03"],
        ["", None, None, "46204"],
        [],
        ["no label", "a", "b"],
    )
    slots = trackers.parse_list_slots(tracker, TYPOS)

    assert rows(slots, "row_no", *run_logs.CHECK_NAMES, "period") == [
        (3, "feed", "mart.t", "a", "b", "2026-06"),
        (4, "feed", "mart.t", "a", "b", "2026-07"),
        (5, "feed", "mart.t", "a", "b", None),
    ]


def test_result_columns_use_nearest_preceding_month_header(sheet):
    tracker = sheet(
        ["", "", "", None, "2026/6", "2026-13", "2026年7月"],
        ["", "", "", "查询结果", "备注", "查询 结果", None, "查询结果（含链接）"],
        ["feed vs t", "a", "b"],
        ["", "a", "b"],
    )

    assert rows(
        trackers.parse_monthly_slots(tracker, TYPOS),
        "row_no",
        "result_column",
        "period",
    ) == [
        (3, "F", "2026-06"),
        (3, "H", "2026-07"),
    ]


@pytest.fixture
def slots(frame):
    check_names = ("feed", "mart.t", "a", "b")
    return frame(
        SLOT_SCHEMA,
        (8, 2, "E", 2, *check_names, "2026-07"),
        (9, 3, "E", 1, *check_names, None),
        (9, 4, "AA", 1, *check_names, "2026-07"),
        (9, 4, "Z", 1, *check_names, "2026-07"),
    )


def test_log_row_matches_first_team_slot_with_missing_period_as_wildcard(sheet, slots):
    log = sheet(
        [], log_row(), log_row("r_unknown_period"), log_row("r_2026年5月"), ["short"]
    )
    mapping = trackers.match_slots(run_logs.parse_log_rows(log), slots, TYPOS)

    assert rows(mapping, "row_no", "matched", "tracker_cell") == [
        (2, True, "Z4"),
        (3, True, "E3"),
        (4, False, None),
        (5, False, None),
    ]


def test_keeps_latest_run_regardless_of_publish_order(sheet, slots, folder):
    def publish(log):
        mapping = trackers.match_slots(run_logs.parse_log_rows(log), slots, TYPOS)
        return rows(
            publishing.publish(mapping, slots, folder), "tracker_cell", "result_text"
        )

    latest_log = sheet([], log_row(exceptions=None), sheet_id=1, day=2)
    published = publish(latest_log)

    assert dict(published) == {
        "Z4": "查询时间：2026.08.01\n查询结果数量：10\n异常数量：\nr_2026年7月",
        **dict.fromkeys(["E2", "E3", "AA4"]),
    }
    assert publish(sheet([], log_row(), sheet_id=2, day=1)) == published
    assert publish(latest_log) == published


def test_increase_of_exactly_five_percentage_points_is_not_a_regression(sheet):
    runs = [
        sheet([], log_row(results="20", exceptions="3"), sheet_id=5, day=1),
        sheet([], log_row(results="20", exceptions="4"), sheet_id=4, day=2),
        sheet([], log_row(results="0"), log_row(results="12.5"), sheet_id=3, day=3),
        sheet(
            [],
            log_row(),
            log_row(exceptions="3.0"),
            log_row(field="new"),
            sheet_id=2,
            day=4,
        ),
    ]
    logs = runs[0].union(runs[1]).union(runs[2]).union(runs[3])
    regressions = run_logs.find_regressions(
        run_logs.typed(run_logs.parse_log_rows(logs))
    )

    comparison_columns = ("exception_share", "previous_sheet_id", "previous_share")
    assert rows(regressions, "sheet_id", "row_no", *comparison_columns) == [
        (2, 3, 0.3, 4, 0.2)
    ]


def test_overwrite_by_run_replaces_only_specified_runs(frame, folder):
    initial_df = frame("run_id int, row_no int", (1, 2), (1, 3), (2, 2), (3, 2))
    publishing.overwrite_by_run(initial_df, initial_df.select("run_id"), folder)
    rerun_df = initial_df.filter(F.col("row_no") == 3)

    history = publishing.overwrite_by_run(
        rerun_df, frame("run_id int", (1,), (3,)), folder
    )
    assert rows(history) == [(1, 3), (2, 2)]

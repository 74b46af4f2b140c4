from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crossfoot import (
    Case,
    CaseContext,
    CleanerRegistry,
    Comparison,
    Period,
    reconcile,
    run_case,
    run_suite,
)
from crossfoot.__main__ import main
from crossfoot.operators import run_logs, trackers
from crossfoot.operators.screens import RowFilter, update_keep_flag
from crossfoot.plans.cases import prepare_sides
from crossfoot.plans.pulls import PullResult
from crossfoot.plans.suite import cases_from_definitions
from tests.support import list_data_files, read_parquet_rows, rows

JUNE = Period.month(2026, 6)
RUN_TIME = datetime(2026, 8, 1, 9, 30)
SPEND_CASE = Case(
    name="spend",
    feed="ads",
    table="mart.sp_keyword_report",
    period=JUNE,
    source=lambda context: context.tables["api"],
    cleaner=lambda df: df.filter("sid IS NOT NULL"),
    restrict=lambda df, _: df.filter("sid != '9'"),
    target=lambda context: context.tables["warehouse"],
    comparison=Comparison(
        ["sid", "report_date"], {"spends": "cost"}, "0.01", scope=["sid"]
    ),
)


@pytest.fixture
def tables(frame):
    records = [
        ("1", "10"),
        ("2", "8"),
        ("2", "1"),
        ("3", "4"),
        ("9", "1"),
        (None, "24"),
    ]
    return {
        "api": frame("sid string, spends string", *records),
        "warehouse": frame("sid bigint, cost int", (1, 10), (2, 8), (3, 0), (4, 7)),
    }


def test_periods_are_labelled_by_month():
    assert (JUNE.label, str(JUNE)) == ("2026年6月", "2026-06-01 - 2026-06-30")
    assert Period(date(2026, 6, 20), date(2026, 7, 10)).label == "2026年6月-2026年7月"
    with pytest.raises(ValueError):
        Period(JUNE.end, JUNE.start)


def test_rejects_case_with_missing_fields_or_invalid_name():
    with pytest.raises(ValueError, match="lacks its target and comparison"):
        replace(SPEND_CASE, target=None, comparison=None)
    with pytest.raises(ValueError, match="folder name"):
        replace(SPEND_CASE, name="../elsewhere")


def test_case_writes_ranked_reports_counts_incomplete_requests_and_log(
    tables, frame, folder
):
    requests_df = frame("request_id int, complete boolean", (1, True), (2, False))
    pull_case = replace(
        SPEND_CASE,
        source=lambda context: PullResult(context.tables["api"], requests_df),
    )
    result = run_case(pull_case, tables, folder, query_date=RUN_TIME.date())
    case_dir = SPEND_CASE.folder_in(folder)

    report = read_parquet_rows(f"{case_dir}/reports/metric=spends")
    assert [(row["sid"], row["diff_rate"]) for row in report] == [
        ("3", 1),
        ("2", 0.125),
        ("1", 0),
    ]
    assert tuple(result.counts) == (6, 5, 4, 3, 1)
    assert [
        row["request_id"]
        for row in read_parquet_rows(f"{case_dir}/incomplete_requests")
    ] == [2]
    names = (
        "spend",
        "ads",
        SPEND_CASE.table,
        "spends",
        "cost",
        JUNE.label,
        "keyword_cost_2026年6月",
    )
    assert rows(result.log) == [(*names, RUN_TIME.date(), 3, 2, 2, 1, False)]


def test_case_with_row_filters_computes_sums_and_counts_in_single_scan(
    spark, tables, folder
):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_rows.add(batch.num_rows)
            yield batch

    filtered_case = replace(
        SPEND_CASE,
        source=lambda _: tables["api"].mapInArrow(
            count_scanned_rows, tables["api"].schema
        ),
        cleaner=RowFilter(lambda df: update_keep_flag(df, F.isnotnull("sid"))),
        restrict=RowFilter(lambda df, _: update_keep_flag(df, F.col("sid") != "9")),
    )
    result = run_case(filtered_case, tables, folder)

    assert scanned_rows.value == 6
    assert (tuple(result.counts), result.non_null) == ((6, 5, 4, 3, 0), {"spends": 4})
    assert rows(result.reports, "sid", "filled_rows") == [("1", 1), ("2", 2), ("3", 1)]


def test_case_without_metrics_reports_unmatched_keys(spark, folder):
    loaders = (lambda _: spark.range(3), lambda _: spark.range(2, 6))
    result = run_case(
        Case("ids", "feed", "table", *loaders, Comparison(["id"])), {}, folder
    )

    assert rows(result.reports.filter("NOT passed"), "id") == [
        (key,) for key in "01345"
    ]
    assert rows(result.log, "source_field", "result_count", "failed_count") == [
        ("keys", 6, 5)
    ]
    assert tuple(result.counts) == (3, 3, 3, 4, 0)


def test_rerun_overwrites_only_its_own_reports(tables, folder):
    july_case = replace(SPEND_CASE, period=Period.month(2026, 7))
    for case in (SPEND_CASE, july_case):
        run_case(case, tables, folder)
    july_files = list_data_files(july_case.folder_in(folder))
    rerun = run_case(SPEND_CASE, {**tables, "api": tables["api"].limit(0)}, folder)

    assert rows(rerun.reports) == []
    assert rows(rerun.log, "result_count", "exception_count") == [(0, 0)]
    assert list_data_files(july_case.folder_in(folder)) == july_files


def test_registered_cleaner_overrides_default_only_for_its_feed_and_table(
    tables, folder
):
    registry = CleanerRegistry()
    registry.register(
        SPEND_CASE.feed, SPEND_CASE.table, lambda df: df.filter("NOT sid <=> 1")
    )
    context = CaseContext(tables, JUNE, folder)
    custom_sides = prepare_sides(SPEND_CASE, context, registry)
    default_sides = prepare_sides(replace(SPEND_CASE, feed="other"), context, registry)

    assert [sid for (sid,) in rows(custom_sides.clean, "sid")] == [
        None,
        "2",
        "2",
        "3",
        "9",
    ]
    assert [sid for (sid,) in rows(custom_sides.target, "sid")] == [2, 3, 4]
    assert [sid for (sid,) in rows(default_sides.clean, "sid")] == [
        "1",
        "2",
        "2",
        "3",
        "9",
    ]


def test_resumed_suite_skips_completed_cases_and_log_maps_to_tracker(
    spark, tables, frame, folder
):
    def raise_connection_error(_):
        raise ConnectionError("the warehouse is away")

    def run_suite_with(second_case):
        disabled_case = replace(
            SPEND_CASE, name="skipped", source=raise_connection_error, enabled=False
        )
        return run_suite(
            spark,
            [SPEND_CASE, second_case, disabled_case],
            tables,
            folder,
            run_time=RUN_TIME,
        )

    with pytest.raises(ConnectionError):
        run_suite_with(
            replace(SPEND_CASE, name="second", target=raise_connection_error)
        )
    completed_dir = SPEND_CASE.folder_in(f"{folder}/2026-08-01_09-30-00")
    original_files = list_data_files(completed_dir)
    log_df = run_suite_with(replace(SPEND_CASE, name="second", feed="untracked"))

    assert original_files and list_data_files(completed_dir) == original_files
    assert rows(log_df, "case_name", "result_count") == [("second", 3), ("spend", 3)]

    cells = [f"ads vs {SPEND_CASE.table}", "spends", "cost", "2026/6"]
    tracker_df = frame(
        "sheet_id int, row_no int, team_id int, cells array<string>", (5, 2, 1, cells)
    )
    mapping_df = trackers.match_slots(
        run_logs.suite_log_to_rows(log_df, 1, RUN_TIME),
        trackers.parse_list_slots(tracker_df, {}),
        {},
    )
    assert rows(mapping_df, "case_name", "query_time", "tracker_cell") == [
        ("second", "2026.08.01", None),
        ("spend", "2026.08.01", "E2"),
    ]


def test_suite_rejects_cases_with_duplicate_name_and_period(spark, tables, folder):
    with pytest.raises(ValueError, match="same name and period: spend"):
        run_suite(spark, [SPEND_CASE, SPEND_CASE], tables, folder)


def test_builds_cases_from_enabled_definitions(tables, frame, folder):
    definitions_df = frame(
        "sheet_id int, feed string, table_name string, enabled boolean, tolerance double, "
        "key_mappings array<struct<source_key:string,target_key:string>>, "
        "metric_mappings array<struct<source_field:string,target_field:string>>",
        (1, "api", "warehouse", True, 1.0, [("sid", "sid")], [("spends", "cost")]),
        (2, "api", "warehouse", False, 0.01, None, []),
    )
    (case,) = cases_from_definitions(
        definitions_df, lambda feed, context: context.tables[feed]
    )
    sides = prepare_sides(case, CaseContext(tables, None, folder))
    passed_df = reconcile(sides.source, sides.target, case.comparison).filter(
        F.col("passed")
    )

    assert (case.name, rows(passed_df, "sid")) == ("1-api-warehouse", [("1",), ("2",)])
    exploded_df = definitions_df.withColumn(
        "sheet_id", F.explode(F.sequence(F.lit(1), F.lit(1_500)))
    )
    assert len(cases_from_definitions(exploded_df, lambda feed, context: None)) == 1_500


def test_cli_forwards_job_options_and_writes_result(spark, data_dir, folder):
    period_args = ["--period", "2026-05-01..2026-05-02"]
    main(["period_totals", "--data", data_dir, "--output", folder, *period_args])

    output_rows = read_parquet_rows(Path(folder, "results", "period_totals"))
    assert {row["report_date"] for row in output_rows} == {"2026-05-01 - 2026-05-02"}

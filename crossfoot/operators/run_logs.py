"""Parse run logs (one row per case and metric in a run) and detect regressions between runs."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.cells import cell
from crossfoot.functions.dates import parse_date
from crossfoot.operators.ordering import with_row_number, with_position, with_previous

# The columns of a run log sheet, from left to right.
LOG_CELLS = (
    "case_name",
    "feed",
    "table_name",
    "source_field",
    "target_field",
    "report_file",
    "query_time",
    "result_count",
    "exception_count",
)
CHECK_NAMES = ("feed", "table_name", "source_field", "target_field")


def parse_log_rows(sheets_df: DataFrame) -> DataFrame:
    """Parse run log sheets into named string columns, skipping the header row."""
    cells = (cell(number).alias(name) for number, name in enumerate(LOG_CELLS, start=1))
    data_df = sheets_df.filter(F.col("row_no") > 1)
    return data_df.select("sheet_id", "row_no", "team_id", "saved_at", *cells)


def suite_log_to_rows(
    run_log_df: DataFrame, team_id: int | None, run_time: datetime
) -> DataFrame:
    """Convert a suite's run log to the ``parse_log_rows`` schema for publishing to trackers.

    The run timestamp is used as the ``sheet_id``.
    """
    numbered_df = with_row_number(
        run_log_df, [], ["case_name", "period_label", "source_field"]
    )
    return numbered_df.withColumn(
        "query_time", F.date_format("query_date", "yyyy.MM.dd")
    ).select(
        F.lit(int(f"{run_time:%Y%m%d%H%M%S}")).alias("sheet_id"),
        (F.col("place") + 1).cast("int").alias("row_no"),
        F.lit(team_id).cast("long").alias("team_id"),
        F.lit(f"{run_time:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz").alias("saved_at"),
        *(F.col(name).cast("string") for name in LOG_CELLS),
    )


def typed(logs_df: DataFrame) -> DataFrame:
    """Parse the counts as longs and ``query_time`` as ``query_date``; invalid values become null."""

    def parse_count(name: str) -> Column:
        return F.regexp_substr(name, F.lit(r"^\d+(?=(?:\.0)?\z)")).try_cast("long")

    return logs_df.withColumns(
        {
            "query_time": parse_date(F.col("query_time"), separator="."),
            "result_count": parse_count("result_count"),
            "exception_count": parse_count("exception_count"),
        }
    ).withColumnRenamed("query_time", "query_date")


def find_regressions(
    typed_logs_df: DataFrame, threshold: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Find checks whose exception rate rose by more than ``threshold`` since the team's last run.

    If a check is logged more than once in a run, its last row is used. Rates are compared as exact
    fractions.
    """
    check_keys = ["team_id", *CHECK_NAMES]
    count_cols = ("result_count", "exception_count")
    runs_df = (
        typed_logs_df.filter(
            (F.col("result_count") > 0) & F.isnotnull("exception_count")
        )
        .groupBy(*check_keys, "sheet_id")
        .agg(
            F.max("row_no").alias("row_no"),
            *(
                F.max_by(name, "row_no").alias(name)
                for name in ("saved_at", *count_cols)
            ),
        )
    )
    sorted_df = with_position(runs_df, check_keys, ["saved_at", "sheet_id"])
    sorted_df = sorted_df.withColumn("run", F.struct("sheet_id", *count_cols))
    lagged_df = with_previous(sorted_df, check_keys, "position", {"previous": "run"})
    (results, exceptions), (prev_results, prev_exceptions) = (
        [F.col(f"{run}.{name}").cast("decimal(19,0)") for name in count_cols]
        for run in ("run", "previous")
    )
    scaled_increase = exceptions * prev_results - prev_exceptions * results
    is_regression = (
        scaled_increase * threshold.denominator
        > results * prev_results * threshold.numerator
    )
    return lagged_df.filter(is_regression).select(
        "sheet_id",
        "row_no",
        *check_keys,
        F.expr("run.exception_count / run.result_count").alias("exception_share"),
        F.col("previous.sheet_id").alias("previous_sheet_id"),
        F.expr("previous.exception_count / previous.result_count").alias(
            "previous_share"
        ),
    )

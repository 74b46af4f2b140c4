"""Parse tracker sheets, in which teams list their expected checks, each with a result cell (slot).

Input sheets have the columns ``sheet_id``, ``row_no``, ``team_id`` and the array ``cells``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all, with_computed_once
from crossfoot.functions import dates
from crossfoot.functions.cells import cell, column_letters, split_pair_label
from crossfoot.functions.text import (
    replace_misspellings,
    match_key,
    non_empty,
    remove_whitespace,
)
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import forward_fill
from crossfoot.operators.run_logs import CHECK_NAMES

# Column positions and labels used in the tracker sheets.
CHECK_CELLS = {"label": 1, "source_field": 2, "target_field": 3}
SAMPLE_DATE_CELL = 4
RESULT_COLUMN = "E"
RESULT_HEADER = "查询结果"
RESULT_LABELS = ("查询时间：", "查询结果数量：", "异常数量：")

SLOT_ADDRESS = ("tracker_sheet_id", "tracker_cell")


def parse_list_slots(sheets: DataFrame, misspellings: Mapping[str, str]) -> DataFrame:
    """Parse slots from trackers that have one check and sample date per row.

    Merged cells leave repeated check names empty, so they are forward-filled. Each slot has a
    sheet, row, team, ``result_column``, the four normalized check names and a ``period``.
    """
    rows = _select_check_cells(
        sheets.filter(F.col("row_no") > 1), cell(SAMPLE_DATE_CELL).alias("sampled")
    )
    filled = forward_fill(rows, ["sheet_id"], "row_no", list(CHECK_CELLS))
    slot_columns = {
        "result_column": F.lit(RESULT_COLUMN),
        "period": dates.normalize_month("sampled"),
    }
    return (
        _parse_check_names(filled, misspellings)
        .withColumns(slot_columns)
        .drop("sampled")
    )


def parse_monthly_slots(
    sheets: DataFrame, misspellings: Mapping[str, str]
) -> DataFrame:
    """Parse slots from trackers that have one column group per month.

    Row 1 holds the month in each group's first column and row 2 identifies its result column.
    The output has the same columns as ``parse_list_slots``.
    """

    def get_header_cells(row_no: int) -> Column:
        return F.max(F.when(F.col("row_no") == row_no, F.col("cells")))

    def parse_result_column(title: Column, index: Column) -> Column:
        period = F.try_element_at(
            F.array_compact(F.slice("months", 1, index + 1)), F.lit(-1)
        )
        is_result = (
            remove_whitespace(title).contains(RESULT_HEADER) & period.isNotNull()
        )
        letters = column_letters(index + 1)
        return F.when(
            is_result, F.struct(letters.alias("result_column"), period.alias("period"))
        )

    layouts = (
        sheets.filter(F.col("row_no").isin(1, 2))
        .groupBy("sheet_id")
        .agg(get_header_cells(1).alias("months"), get_header_cells(2).alias("titles"))
        .withColumn(
            "months", F.transform("months", lambda text: dates.extract_month(text))
        )
        .select(
            "sheet_id",
            F.array_compact(F.transform("titles", parse_result_column)).alias("layout"),
        )
    )
    checks = _parse_check_names(
        _select_check_cells(sheets.filter(F.col("row_no") > 2)), misspellings
    )
    with_layout = lookup_join(checks, layouts, ["sheet_id"], "inner")
    return with_layout.select("*", F.inline("layout")).drop("layout")


def match_slots(
    logs: DataFrame, slots: DataFrame, misspellings: Mapping[str, str]
) -> DataFrame:
    """Add the ``period`` and the team's first matching slot to each run log row.

    If the report name has no month, the row matches the check's first slot in any period. Slots are
    deduplicated by check and period before the join, so repeated checks cannot cause fan-out.
    """
    keyed_logs = _with_join_key(logs, misspellings)
    mapping = lookup_join(
        keyed_logs, _first_slot_per_check(slots), ["team_id", "_check"]
    ).drop("_check")
    return mapping.withColumn("matched", F.isnotnull("tracker_cell"))


def match_slots_for_all_teams(
    logs: DataFrame, slots: DataFrame, misspellings: Mapping[str, str]
) -> DataFrame:
    """Like ``match_slots``, but return a row per matching team, or one unmatched row if none."""
    keyed_logs = _with_join_key(logs.drop("team_id"), misspellings)
    first_slots = _first_slot_per_check(slots)
    matched = lookup_join(first_slots, keyed_logs, ["_check"], "inner")
    unmatched = lookup_join(
        keyed_logs, first_slots.select("_check").distinct(), ["_check"], "left_anti"
    )
    mapping = union_all([matched, unmatched]).drop("_check")
    return mapping.withColumn("matched", F.isnotnull("tracker_cell"))


def get_slot_addresses(slots: DataFrame) -> DataFrame:
    """Return each slot's ``tracker_sheet_id`` and ``tracker_cell`` (e.g. E7)."""
    return slots.select(*_address_columns())


def result_text() -> Column:
    """Format a run log row as slot text: query time, result and exception counts, report name."""

    def strip_suffix(name: str, suffix_pattern: str) -> Column:
        return F.regexp_replace(F.coalesce(name, F.lit("")), suffix_pattern + r"\z", "")

    counts = (
        strip_suffix(name, r"\.0") for name in ("result_count", "exception_count")
    )
    values = (strip_suffix("query_time", ""), *counts)
    lines = (
        F.concat(F.lit(label), value) for label, value in zip(RESULT_LABELS, values)
    )
    return F.concat_ws("\n", *lines, strip_suffix("report_file", r"\.xlsx"))


def _first_slot_per_check(slots: DataFrame) -> DataFrame:
    """Return each team's first slot per ``_check`` key: four names plus a period or wildcard."""
    match_periods = F.array(F.col("period"), F.lit(dates.UNKNOWN_PERIOD))
    column_order = (F.length("result_column"), "result_column")
    return (
        slots.withColumn("serves", F.explode(match_periods))
        .groupBy("team_id", *CHECK_NAMES, "serves")
        .agg(F.min(F.struct("sheet_id", "row_no", *column_order)).alias("slot"))
        .select("team_id", F.array(*CHECK_NAMES, "serves").alias("_check"), "slot.*")
        .select("team_id", "_check", *_address_columns())
    )


def _with_join_key(logs: DataFrame, misspellings: Mapping[str, str]) -> DataFrame:
    names = _normalized_names({name: F.col(name) for name in CHECK_NAMES}, misspellings)
    period = dates.extract_month(F.col("report_file"), dates.MONTH_LABEL_PATTERN)
    join_key = F.array(
        *names.values(), F.coalesce("period", F.lit(dates.UNKNOWN_PERIOD))
    )
    return logs.withColumn("period", period).withColumn("_check", join_key)


def _address_columns() -> list[Column]:
    cell_name = F.concat("result_column", F.col("row_no").cast("string"))
    return [
        F.col("sheet_id").alias("tracker_sheet_id"),
        cell_name.alias("tracker_cell"),
    ]


def _select_check_cells(df: DataFrame, *extra_columns: Column) -> DataFrame:
    cells = (
        non_empty(cell(position)).alias(name) for name, position in CHECK_CELLS.items()
    )
    return df.select("sheet_id", "row_no", "team_id", *cells, *extra_columns)


def _parse_check_names(df: DataFrame, misspellings: Mapping[str, str]) -> DataFrame:
    """Extract and normalize the four check names, dropping rows where any is missing."""
    with_pair = with_computed_once(df, "pair", split_pair_label(F.col("label")))
    raw_names = (
        F.get("pair", 0),
        F.get("pair", 1),
        F.col("source_field"),
        F.col("target_field"),
    )
    names = _normalized_names(dict(zip(CHECK_NAMES, raw_names)), misspellings)
    check = F.struct(*(non_empty(value).alias(name) for name, value in names.items()))
    with_check = with_computed_once(with_pair, "check", check).drop(
        "pair", *CHECK_CELLS
    )
    return (
        with_check.select("*", "check.*").drop("check").dropna(subset=list(CHECK_NAMES))
    )


def _normalized_names(
    names: Mapping[str, Column], misspellings: Mapping[str, str]
) -> dict[str, Column]:
    keys = {name: match_key(value) for name, value in names.items()}
    return {
        **keys,
        "table_name": replace_misspellings(keys["table_name"], misspellings),
    }

"""Run a case: reconcile one feed against one warehouse table and write the reports and a log."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crossfoot.concurrency import side_by_side
from crossfoot.frames import Transform, column, union_all
from crossfoot.functions.dates import UNKNOWN_PERIOD
from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.operators import compare
from crossfoot.operators.compare import Comparison, conform_sides, metric_details
from crossfoot.operators.exact_sums import IS_MAIN_PART
from crossfoot.operators.scoping import with_constant_keys
from crossfoot.operators.screens import (
    KEEP_FLAG,
    RowFilter,
    init_keep_flag,
    filter_by_keep_flag,
)
from crossfoot.operators.summaries import metric_summary
from crossfoot.plans.periods import Period
from crossfoot.plans.pulls import PullResult
from crossfoot.sinks.reports import report_prefix, write_metric_reports
from crossfoot.sources.tables import TableResolver
from crossfoot.storage import materialize, save_table, write_table

logger = logging.getLogger(__name__)

LOG_SCHEMA = (
    "case_name string, feed string, table_name string, source_field string, target_field string, "
    "period_label string, report_file string, query_date date, result_count bigint, "
    "failed_count bigint, exception_count bigint, incomplete_requests bigint, complete boolean"
)
_COUNT_COLUMNS = (
    "raw_rows",
    "clean_rows",
    "scoped_source_rows",
    "scoped_target_rows",
    "incomplete_requests",
)
# Column recording the last stage a source row reached, and its possible values.
_STAGE = "_stage"
_RAW, _CLEAN, _IN_SCOPE = range(3)


@dataclass(frozen=True)
class CaseContext:
    """Context passed to a case's steps. ``folder`` is the case's folder for any data they land."""

    tables: TableResolver
    period: Period | None
    folder: str


Step = Callable[[DataFrame, CaseContext], DataFrame]


@dataclass(frozen=True)
class Case:
    """The definition of one reconciliation check.

    Source records go through ``enrich``, the cleaner and ``restrict``, in that order. The target
    goes through the cleaner and ``roll_up``; ``comparison.scope`` then limits it to the source's
    keys. If the cleaner and ``restrict`` are ``RowFilter`` instances, one source scan yields the
    sums and all row counts. Any other function needs an extra scan to count its input.

    Attributes:
        source: Reads the feed's records, or pulls them and also returns a request audit.
        target: Reads the warehouse rows.
        enrich: Fills in missing data without adding or dropping records.
        cleaner: The default cleaner, used unless one is registered for this feed and table.
        restrict: Filters the records to those in scope.
        roll_up: Aggregates the target rows when a plain sum is incorrect or insufficient.
        constants: Values for key columns missing from either side. ``report_date`` and ``date``
            default to the period.
        report_name: The report name prefix; derived from the table name by default.
    """

    name: str
    feed: str
    table: str
    source: Callable[[CaseContext], DataFrame | PullResult] | None = None
    target: Callable[[CaseContext], DataFrame] | None = None
    comparison: Comparison | None = None
    period: Period | None = None
    enrich: Step | None = None
    cleaner: Transform | None = None
    restrict: Step | None = None
    roll_up: Step | None = None
    constants: Mapping[str, object] = field(default_factory=dict)
    report_name: str | None = None
    enabled: bool = True

    def __post_init__(self) -> None:
        missing = [
            attr
            for attr in ("source", "target", "comparison")
            if not getattr(self, attr)
        ]
        if missing:
            raise ValueError(f"Case {self.name!r} lacks its {' and '.join(missing)}")
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", self.name, re.ASCII):
            raise ValueError(f"Case name {self.name!r} cannot serve as a folder name")

    def folder_in(self, output_folder: str) -> str:
        """Return the results folder for this case and its period."""
        period = f"{self.period.start}_{self.period.end}" if self.period else "current"
        return f"{output_folder}/cases/{self.name}/{period}"


class CleanerRegistry:
    """Custom cleaners keyed by feed and table. Each overrides the case's default on both sides."""

    def __init__(self) -> None:
        self._cleaners: dict[tuple[str, str], Transform] = {}

    def register(self, feed: str, table: str, cleaner: Transform) -> None:
        """Register ``cleaner`` for all cases with this feed and table."""
        self._cleaners[feed, table] = cleaner

    def cleaner_for(self, case: Case) -> Transform | None:
        """Return the registered cleaner, falling back to the case's default, if any."""
        return self._cleaners.get((case.feed, case.table)) or case.cleaner


@dataclass(frozen=True)
class CaseSides:
    """A case's source and target rows, plus the request audit if the source was pulled.

    ``staged`` holds the in-scope source rows and those rejected by a ``RowFilter``, each tagged
    with its stage. ``counted_apart`` holds the rows for counts that ``staged`` cannot provide.
    """

    staged: DataFrame
    target: DataFrame
    requests: DataFrame | None
    counted_apart: Mapping[str, DataFrame]

    @property
    def clean(self) -> DataFrame:
        """The source rows that remain after cleaning."""
        clean_rows = self.staged.filter(F.col(_STAGE) >= _CLEAN).drop(_STAGE)
        return self.counted_apart.get("clean_rows", clean_rows)

    @property
    def source(self) -> DataFrame:
        """The source rows in scope for the comparison."""
        return self.staged.filter(F.col(_STAGE) == _IN_SCOPE).drop(_STAGE)


@dataclass(frozen=True)
class CaseResult:
    """The stored reports, log and row counts of a finished case.

    ``non_null`` maps each metric to its non-null count among the compared source rows.
    """

    reports: DataFrame
    log: DataFrame
    counts: Row
    non_null: Mapping[str, int]


def prepare_sides(
    case: Case, context: CaseContext, cleaners: CleanerRegistry | None = None
) -> CaseSides:
    """Read, enrich, clean and filter a case's inputs, and validate their required columns."""
    cleaner = (cleaners or CleanerRegistry()).cleaner_for(case) or RowFilter(
        lambda df: df
    )
    raw = case.source(context)
    requests = None
    count_inputs = {}
    if isinstance(raw, PullResult):
        raw, requests = raw.records, raw.requests
    period = str(case.period) if case.period else None
    constants = {"report_date": period, "date": period, **case.constants}

    def apply_step(step: Step | None, df: DataFrame) -> DataFrame:
        return step(df, context) if step else df

    if isinstance(cleaner, RowFilter):
        source = cleaner.mark(init_keep_flag(apply_step(case.enrich, raw)))
    else:
        source, count_inputs["raw_rows"] = (
            init_keep_flag(cleaner(apply_step(case.enrich, raw))),
            raw,
        )
    source, target = conform_sides(
        with_constant_keys(source, constants),
        with_constant_keys(cleaner(case.target(context)), constants),
        case.comparison,
    )
    if case.restrict and not isinstance(case.restrict, RowFilter):
        count_inputs = {"raw_rows": raw, "clean_rows": filter_by_keep_flag(source)}
        source = init_keep_flag(case.restrict(filter_by_keep_flag(source), context))
    source = source.withColumn(_STAGE, F.when(F.col(KEEP_FLAG), _CLEAN).otherwise(_RAW))
    if isinstance(case.restrict, RowFilter):
        source = case.restrict.mark(source, context)
    staged = source.withColumn(
        _STAGE, F.when(F.col(KEEP_FLAG), _IN_SCOPE).otherwise(F.col(_STAGE))
    )
    target = with_constant_keys(apply_step(case.roll_up, target), constants)
    return CaseSides(staged.drop(KEEP_FLAG), target, requests, count_inputs)


def run_case(
    case: Case,
    tables: TableResolver,
    output_folder: str,
    *,
    cleaners: CleanerRegistry | None = None,
    query_date: date | None = None,
) -> CaseResult:
    """Run a case and write its results under ``case.folder_in(output_folder)``.

    ``reports`` has a folder per metric, ``row_counts`` has the row count after each stage and each
    metric's ``non_null`` count, and ``incomplete_requests`` lists requests whose records may be
    missing. ``log`` has a row per metric and is written last, so it marks the case as finished. A
    rerun overwrites only these outputs.

    A case is logged as ``complete`` unless a request was incomplete or no source row was compared.
    Zero failures means that source and target agree only if the case is complete.
    """
    folder = case.folder_in(output_folder)
    sides = prepare_sides(case, CaseContext(tables, case.period, folder), cleaners)
    grains = case.comparison.by_grain()
    source_sums = [_sum_source(sides, grain) for grain in grains]
    aligned = [_align(sums, sides, grain) for sums, grain in zip(source_sums, grains)]
    row_counts = _row_counts(sides, grains, source_sums, aligned[0])
    details = cast_amounts_to_double(union_all(map(metric_details, aligned, grains)))
    writes = [
        lambda: write_metric_reports(
            details, case.comparison.key_names, f"{folder}/reports"
        ),
        lambda: save_table(row_counts, f"{folder}/row_counts").first(),
    ]
    if sides.requests is not None:
        incomplete = sides.requests.filter("NOT complete")
        writes.append(lambda: write_table(incomplete, f"{folder}/incomplete_requests"))
    reports, (*count_values, non_null), *_ = side_by_side(details.sparkSession, writes)
    counts = Row(*_COUNT_COLUMNS)(*count_values)
    if _is_complete(counts):
        logger.info("Case %s: %s, non-null %s", case.name, counts.asDict(), non_null)
    else:
        logger.warning("Case %s is incomplete: %s", case.name, counts.asDict())

    # Summarize the stored reports, which is cheaper than recomputing the comparison.
    summary = metric_summary(reports, case.comparison)
    log = _log_rows(case, summary, query_date or date.today(), counts)
    return CaseResult(reports, save_table(log, f"{folder}/log"), counts, non_null)


def _sum_source(sides: CaseSides, grain: Comparison) -> DataFrame:
    """Aggregate the source. Rejected rows get null keys, so they collapse to one row per stage."""
    keys = {name: f"_key_{index}" for index, name in enumerate(grain.keys)}
    in_scope = F.col(_STAGE) == _IN_SCOPE
    keyed_rows = sides.staged.withColumns(
        {keys[name]: F.when(in_scope, column(name)) for name in keys}
    )
    return materialize(
        compare.sum_side(keyed_rows, keys, list(grain.metrics), "source", _STAGE)
    )


def _align(source_sums: DataFrame, sides: CaseSides, grain: Comparison) -> DataFrame:
    target, grain = compare.scope_by_rows(sides.source, sides.target, grain)
    joined = compare.join_sides(
        source_sums.filter(F.col(_STAGE) == _IN_SCOPE).drop(_STAGE), target, grain
    )
    return compare.align_checkpointed(joined, grain)


def _row_counts(
    sides: CaseSides,
    grains: list[Comparison],
    source_sums: list[DataFrame],
    aligned: DataFrame,
) -> DataFrame:
    """Build a single row of counts, reusing the source aggregates for the per-stage counts."""
    stage_count_exprs = (
        f"IF({_STAGE} >= {stage}, source_rows, 0) AS {name}"
        for name, stage in zip(_COUNT_COLUMNS, (_RAW, _CLEAN, _IN_SCOPE))
        if name not in sides.counted_apart
    )
    partial_counts = [
        source_sums[0].filter(IS_MAIN_PART).selectExpr(*stage_count_exprs),
        aligned.selectExpr(
            "target_rows AS scoped_target_rows", "0 AS incomplete_requests"
        ),
        *(df.selectExpr(f"1 AS {name}") for name, df in sides.counted_apart.items()),
    ]
    if sides.requests is not None:
        partial_counts.append(
            sides.requests.filter("NOT complete").selectExpr("1 AS incomplete_requests")
        )
    non_null = {}
    for grain_index, (grain, sums) in enumerate(zip(grains, source_sums)):
        in_scope_sums = sums.filter(f"{IS_MAIN_PART} AND {_STAGE} = {_IN_SCOPE}")
        partial_counts.append(
            in_scope_sums.selectExpr(f"filled AS filled_{grain_index}")
        )
        non_null |= {
            name: f"filled_{grain_index}[{index}]"
            for index, name in enumerate(grain.metrics)
        }
    totals = [
        F.expr(f"zeroifnull(sum({name}))")
        for name in (*_COUNT_COLUMNS, *non_null.values())
    ]
    by_metric = F.map_from_arrays(
        F.lit(list(non_null)), F.array(*totals[len(_COUNT_COLUMNS) :])
    )
    return union_all(partial_counts).select(
        *(total.alias(name) for total, name in zip(totals, _COUNT_COLUMNS)),
        by_metric.cast("map<string,bigint>").alias("non_null"),
    )


def _is_complete(counts: Row) -> bool:
    return counts.scoped_source_rows > 0 and not counts.incomplete_requests


def _log_rows(
    case: Case, summary: DataFrame, query_date: date, counts: Row
) -> DataFrame:
    label = case.period.label if case.period else UNKNOWN_PERIOD
    prefix = case.report_name or report_prefix(case.table)
    return summary.select(
        F.lit(case.name).alias("case_name"),
        F.lit(case.feed).alias("feed"),
        F.lit(case.table).alias("table_name"),
        "source_field",
        "target_field",
        F.lit(label).alias("period_label"),
        F.concat_ws("_", F.lit(prefix), "target_field", F.lit(label)).alias(
            "report_file"
        ),
        F.lit(query_date.isoformat()).cast("date").alias("query_date"),
        F.col("total_keys").alias("result_count"),
        F.col("failed_keys").alias("failed_count"),
        F.col("exception_keys").alias("exception_count"),
        F.lit(counts.incomplete_requests).cast("long").alias("incomplete_requests"),
        F.lit(_is_complete(counts)).alias("complete"),
    )

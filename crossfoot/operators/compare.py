"""Reconcile two tables: aggregate to a common grain, align on keys and compare each metric."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crossfoot.frames import column, quoted, union_all
from crossfoot.functions import verdicts
from crossfoot.functions.numbers import WIDE_COLUMN
from crossfoot.functions.text import as_text
from crossfoot.operators import exact_sums
from crossfoot.operators.exact_sums import IS_WIDE, PART_COLUMNS
from crossfoot.operators.scoping import filter_to_scope
from crossfoot.storage import materialize

ColumnMapping = Mapping[str, str] | Sequence[str]

# Above this many metrics, it is cheaper to aggregate each side separately and join the results.
MAX_METRICS_IN_ONE_PASS = 4
# Metric name reported by a comparison that has keys but no metrics.
KEYS_ONLY = "keys"


class MissingColumnsError(ValueError):
    """Raised when a comparison references columns that are missing from its tables."""


@dataclass(frozen=True)
class Comparison:
    """Column mappings and tolerances for a reconciliation. Results use source column names.

    Attributes:
        keys: The grain, as a source-to-target mapping or a list of shared column names. Keys are
            compared null-safely as untrimmed strings. If empty, grand totals are compared.
        metrics: Columns to sum, in the same format as ``keys``. If empty, only keys are compared.
        tolerance: Maximum absolute difference that passes.
        exception_threshold: Maximum relative difference that is not flagged as an exception.
        metric_keys: Per-metric grain overrides, looked up by source name, then by target name.
        scope: Keys that filter the target to rows whose trimmed values match some source row.
    """

    keys: ColumnMapping = ()
    metrics: ColumnMapping = ()
    tolerance: Decimal | float | str = 0
    exception_threshold: Decimal | float | str = "0.001"
    metric_keys: Mapping[str, ColumnMapping] = field(default_factory=dict)
    scope: ColumnMapping = ()

    def __post_init__(self) -> None:
        keys = _as_mapping(self.keys)
        scope = self.scope
        if not isinstance(scope, Mapping):
            scope = {name: keys.get(name, name) for name in scope}
        normalized = {
            "keys": keys,
            "metrics": _as_mapping(self.metrics),
            "tolerance": Decimal(str(self.tolerance)),
            "exception_threshold": Decimal(str(self.exception_threshold)),
            "metric_keys": {
                name: _as_mapping(pairs) for name, pairs in self.metric_keys.items()
            },
            "scope": dict(scope),
        }
        for name, value in normalized.items():
            object.__setattr__(self, name, value)
        if not self.keys and not self.metrics:
            raise ValueError("A comparison needs keys or metrics")
        if self.tolerance < 0 or self.exception_threshold < 0:
            raise ValueError("Tolerance and exception threshold cannot be negative")

    @property
    def key_names(self) -> list[str]:
        """Key columns in the detail output, across all grains."""
        return list(
            dict.fromkeys(name for grain in self.by_grain() for name in grain.keys)
        )

    @property
    def reported(self) -> Mapping[str, str]:
        """Metrics included in details, reports and logs, or ``KEYS_ONLY`` if there are none."""
        return self.metrics or {KEYS_ONLY: KEYS_ONLY}

    def only(self, *metrics: str) -> Comparison:
        """Return a copy of this comparison restricted to the given metrics."""
        return replace(self, metrics={name: self.metrics[name] for name in metrics})

    def by_grain(self) -> list[Comparison]:
        """Return one comparison per grain, so metrics that share one are aggregated together."""
        metrics_by_grain: dict[tuple, dict[str, str]] = {}
        for source, target in self.metrics.items():
            keys = (
                self.metric_keys.get(source)
                or self.metric_keys.get(target)
                or self.keys
            )
            metrics_by_grain.setdefault(tuple(keys.items()), {})[source] = target
        comparisons = [
            replace(self, keys=dict(keys), metrics=metrics, metric_keys={})
            for keys, metrics in metrics_by_grain.items()
        ]
        return comparisons or [self]


def reconcile(
    source: DataFrame, target: DataFrame, comparison: Comparison, *, eager: bool = False
) -> DataFrame:
    """Compare two tables and return one row per key and metric (see ``metric_details``).

    With multiple grains, key columns outside a metric's grain are null. Evaluation is lazy, except
    that a scoped comparison aggregates the source immediately and ``eager`` aggregates both sides
    immediately (see ``align_checkpointed``).
    """
    source, target = conform_sides(source, target, comparison)
    return union_all(
        metric_details(align(source, target, grain, eager=eager), grain)
        for grain in comparison.by_grain()
    )


def conform_sides(
    source: DataFrame, target: DataFrame, comparison: Comparison
) -> tuple[DataFrame, DataFrame]:
    """Validate that both sides have the mapped columns, reporting all missing ones in one error.

    An empty input often has no schema, so its missing columns are added instead.
    """
    key_mappings = (grain.keys for grain in comparison.by_grain())
    mappings = [*key_mappings, comparison.scope, comparison.metrics]
    pairs = [pair for mapping in mappings for pair in mapping.items()]
    conformed, errors = [], []
    for side, df, names in zip(("source", "target"), (source, target), zip(*pairs)):
        missing = [name for name in dict.fromkeys(names) if name not in df.columns]
        if missing and df.columns and (df.isStreaming or not df.isEmpty()):
            errors.append(f"the {side} lacks {', '.join(missing)}")
        elif missing:
            df = df.limit(0).withColumns(dict.fromkeys(missing, as_text(F.lit(None))))
        conformed.append(df)
    if errors:
        raise MissingColumnsError("Mapped columns are missing: " + "; ".join(errors))
    return conformed[0], conformed[1]


def sum_to_grain(
    df: DataFrame, keys: Mapping[str, str], metrics: Iterable[str]
) -> DataFrame:
    """Aggregate one side into ``key`` (a struct of strings), ``rows`` and ``sums`` in metric order.

    ``keys`` maps each output key name to its input column. Sums are computed exactly and then
    rounded to amount precision.
    """
    partial_sums = sum_side(df, keys, list(metrics), "source").drop("key_hash")
    mirrored = partial_sums.selectExpr(
        "*", "source_sums AS target_sums", "source_digits AS target_digits"
    )
    totals = exact_sums.finalize_sums(mirrored, ["key"], Decimal(0))
    return totals.selectExpr("key", "source_rows AS rows", "source_sums AS sums")


def sum_side(
    df: DataFrame,
    keys: Mapping[str, str],
    metrics: Sequence[str],
    side: str,
    stage: str | None = None,
) -> DataFrame:
    """Compute one side's partial sums (see ``exact_sums``) per ``key``, a struct of strings.

    ``key_hash`` speeds up joins, since it sorts much faster than the struct. If a ``stage`` column
    is given, it is added to the grouping keys and ``filled`` counts each metric's non-null
    values.
    """
    string_keys = [as_text(input_col).alias(name) for name, input_col in keys.items()]
    select_cols = [
        F.hash(F.lit(0), *string_keys).alias("key_hash"),
        F.struct(*string_keys).alias("key"),
    ]
    group_cols = ["key_hash", "key", *PART_COLUMNS]
    aggregates = exact_sums.build_sum_aggregates(len(metrics), side)
    if stage:
        flags = {f"_filled_{index}": quoted(name) for index, name in enumerate(metrics)}
        select_cols += [
            stage,
            *(F.expr(f"isnotnull({col}) AS {flag}") for flag, col in flags.items()),
        ]
        group_cols.append(stage)
        counts = ", ".join(f"count_if({flag})" for flag in flags)
        aggregates.append(F.expr(f"CAST(array({counts}) AS array<bigint>) AS filled"))
    return (
        exact_sums.prepare_sum_parts(df, select_cols, metrics, side)
        .groupBy(*group_cols)
        .agg(*aggregates)
    )


def sum_both_sides(
    source: DataFrame, target: DataFrame, comparison: Comparison
) -> DataFrame:
    """Compute both sides' partial sums in one aggregation, without a join. Supports streaming."""
    keys = comparison.keys
    metrics = comparison.metrics
    sides = {
        "source": (source, keys, metrics),
        "target": (target, keys.values(), metrics.values()),
    }
    tagged_dfs, aggregates = [], []
    for side, (df, key_columns, metric_columns) in sides.items():
        string_keys = [
            as_text(input_col).alias(name) for name, input_col in zip(keys, key_columns)
        ]
        tagged_dfs.append(
            exact_sums.prepare_sum_parts(df, string_keys, list(metric_columns), side)
        )
        aggregates += exact_sums.build_sum_aggregates(len(metrics), side)
    if not keys and not source.isStreaming:
        # Add a seed row so that empty inputs still produce a grand total.
        seed_exprs = (f"0 AS {name}" for name in PART_COLUMNS)
        tagged_dfs.append(source.sparkSession.range(0, 1, 1, 1).selectExpr(*seed_exprs))
    return (
        union_all(tagged_dfs)
        .groupBy(*map(quoted, keys), *PART_COLUMNS)
        .agg(*aggregates)
    )


def join_sides(
    source_sums: DataFrame, target: DataFrame, comparison: Comparison
) -> DataFrame:
    """Aggregate the target and full outer join it to the source's ``sum_side`` output.

    A scoped comparison reads ``source_sums`` twice. Each row only evaluates its own side's sums.
    Nulls inside the key struct match under plain equality, so the join needs no extra shuffle.
    """
    target_sums = sum_side(
        target, comparison.keys, list(comparison.metrics.values()), "target"
    )
    if comparison.scope:
        scope = [(F.col("key")[name],) * 2 for name in comparison.scope]
        target_sums = filter_to_scope(target_sums, source_sums, scope)
    joined = source_sums.join(target_sums, ["key_hash", "key", *PART_COLUMNS], "full")
    row_counts = {name: F.zeroifnull(name) for name in ("source_rows", "target_rows")}
    return joined.select("key.*", *joined.drop("key_hash", "key").columns).withColumns(
        row_counts
    )


def scope_by_rows(
    source: DataFrame, target: DataFrame, comparison: Comparison
) -> tuple[DataFrame, Comparison]:
    """Apply the scope filter before aggregation if it needs columns outside the grouping keys."""
    if comparison.scope.items() <= comparison.keys.items():
        return target, comparison
    pairs = [
        (target_col, source_col) for source_col, target_col in comparison.scope.items()
    ]
    return filter_to_scope(target, source, pairs), replace(comparison, scope=())


def align(
    source: DataFrame, target: DataFrame, comparison: Comparison, *, eager: bool = False
) -> DataFrame:
    """Return one row per key present on either side, at the comparison's default grain.

    Columns: the keys, ``source_rows``, ``target_rows``, ``presence``, and the arrays
    ``source_sums``, ``target_sums`` and ``wide`` in metric order. Rows are pre-aggregated before
    the shuffle, which also mitigates key skew. See ``reconcile`` for ``eager``.
    """
    source, target = conform_sides(source, target, comparison)
    target, comparison = scope_by_rows(source, target, comparison)
    keys = comparison.keys
    metrics = list(comparison.metrics)
    if comparison.scope or (keys and len(metrics) > MAX_METRICS_IN_ONE_PASS):
        source_sums = sum_side(source, {name: name for name in keys}, metrics, "source")
        partial_sums = join_sides(
            materialize(source_sums) if comparison.scope else source_sums,
            target,
            comparison,
        )
    else:
        partial_sums = sum_both_sides(source, target, comparison)
    if eager:
        return align_checkpointed(partial_sums, comparison)
    return align_parts(partial_sums, comparison, all_plain=not metrics)


def align_checkpointed(partial_sums: DataFrame, comparison: Comparison) -> DataFrame:
    """Eagerly checkpoint the partial sums, then apply ``align_parts``.

    The result can be reused without rescanning the inputs. The write also observes whether any key
    needs wide (extended-precision) arithmetic, so ordinary values skip it without a second pass.
    """
    # A retried task may be observed twice, which is safe because bool_or is idempotent.
    observation = Observation()
    checkpointed = materialize(
        partial_sums.observe(observation, F.bool_or(F.expr(IS_WIDE)).alias("any_wide"))
    )
    return align_parts(
        checkpointed, comparison, all_plain=observation.get.get("any_wide") is False
    )


def align_parts(
    partial_sums: DataFrame, comparison: Comparison, *, all_plain: bool = False
) -> DataFrame:
    """Finalize partial sums into an aligned DataFrame. Set ``all_plain`` only if none is wide."""
    keys = list(comparison.keys)
    threshold = comparison.exception_threshold
    totals = exact_sums.finalize_sums(
        partial_sums, keys, threshold, all_plain=all_plain
    )
    presence = verdicts.presence(column("source_rows"), column("target_rows"))
    return totals.withColumn("presence", presence if keys else F.lit(verdicts.BOTH))


def metric_passes(comparison: Comparison, metric: str) -> Column:
    """Return whether a metric passes, as a predicate on an aligned DataFrame."""
    return _within_tolerance(*_metric_columns(comparison, metric), comparison)


def key_passes(comparison: Comparison) -> Column:
    """Return whether an aligned row's key is present on both sides and all its metrics pass."""
    checks = (metric_passes(comparison, metric) for metric in comparison.metrics)
    return reduce(and_, checks, column("presence") == verdicts.BOTH)


def metric_details(aligned: DataFrame, comparison: Comparison) -> DataFrame:
    """Unpivot an aligned DataFrame to long format, with one row per key and metric.

    Keeps the keys, presence and row counts, and adds ``metric``, ``source_value``, ``target_value``
    and the ``with_verdicts`` columns. Values use the amount type. Sums that do not fit are held in
    ``wide``; use ``numbers.cast_amounts_to_double`` to display them.
    """
    metric_names = F.lit(list(comparison.reported))
    count_exprs = ["zeroifnull(get(filled, _index)) AS filled_rows"] * (
        "filled" in aligned.columns
    )
    details = aligned.select(
        "*", F.posexplode(metric_names).alias("_index", "metric")
    ).selectExpr(
        *map(quoted, comparison.keys),
        "metric",
        "get(source_sums, _index) AS source_value",
        "get(target_sums, _index) AS target_value",
        "presence",
        "source_rows",
        "target_rows",
        *count_exprs,
        f"get({WIDE_COLUMN}, _index) AS {WIDE_COLUMN}",
    )
    return with_verdicts(details, comparison)


def with_verdicts(details: DataFrame, comparison: Comparison) -> DataFrame:
    """Add ``diff``, ``passed``, ``diff_rate`` and ``is_exception`` to source and target sums."""
    source = column("source_value")
    target = column("target_value")
    wide = column(WIDE_COLUMN)
    exceeds_threshold = verdicts.is_exception(
        source, target, comparison.exception_threshold
    )
    return details.withColumns(
        {
            "diff": F.coalesce(wide["exact_diff"], F.abs(source - target)),
            "passed": _within_tolerance(source, target, wide, comparison),
            "diff_rate": F.nvl2(
                wide, wide["diff_rate"], verdicts.diff_rate(source, target)
            ),
            "is_exception": F.coalesce(wide["is_exception"], exceeds_threshold),
        }
    )


def wide_details(
    aligned: DataFrame, comparison: Comparison, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Return wide-format details: one row per key, four columns per metric and a ``row_status``.

    Metric columns are prefixed with their entry in ``labels``, defaulting to the metric name.
    Numeric values are doubles.
    """
    columns = []
    for metric in comparison.metrics:
        label = (labels or {}).get(metric, metric)
        source, target, wide = _metric_columns(comparison, metric)
        values = {
            "source": (wide["source_value"], source),
            "target": (wide["target_value"], target),
            "diff": (wide["diff"], F.abs(source - target)),
        }
        for name, (wide_value, amount) in values.items():
            columns.append(
                F.coalesce(wide_value, amount.cast("double")).alias(f"{label}_{name}")
            )
        columns.append(metric_passes(comparison, metric).alias(f"{label}_passed"))
    status = F.when(key_passes(comparison), "pass").otherwise("fail")
    return aligned.select(
        *map(quoted, comparison.keys), *columns, status.alias("row_status")
    )


def key_verdicts(aligned: DataFrame, comparison: Comparison) -> DataFrame:
    """Return one row per key with its ``presence`` and an overall ``passed`` flag."""
    passed = key_passes(comparison).alias("passed")
    return aligned.select(*map(quoted, comparison.keys), "presence", passed)


def _metric_columns(comparison: Comparison, metric: str) -> list[Column]:
    """Return a metric's source sum, target sum and wide values from an aligned DataFrame."""
    index = list(comparison.metrics).index(metric)
    return [F.get(name, index) for name in ("source_sums", "target_sums", WIDE_COLUMN)]


def _within_tolerance(
    source: Column, target: Column, wide: Column, comparison: Comparison
) -> Column:
    amounts_pass = verdicts.passes_reconciliation(
        source, target, column("presence"), comparison.tolerance
    )
    return F.coalesce(wide["exact_diff"] <= F.lit(comparison.tolerance), amounts_pass)


def _as_mapping(pairs: ColumnMapping) -> dict[str, str]:
    return dict(pairs) if isinstance(pairs, Mapping) else {name: name for name in pairs}

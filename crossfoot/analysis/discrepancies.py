"""Analyse reconciliation details for totals, persistent or offsetting differences, and causes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossfoot.frames import create_literal_df, union_all
from crossfoot.functions import verdicts
from crossfoot.functions.dates import to_month_index
from crossfoot.functions.numbers import AMOUNT
from crossfoot.functions.text import as_text
from crossfoot.operators.compare import Comparison, sum_to_grain
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import running_sum, top_n_per_group, with_position
from crossfoot.operators.rollups import sums
from crossfoot.storage import materialize, stage

ROUNDING_LIMIT = Decimal("0.05")
UNIT_FACTOR = 100


def aggregate_differences(details: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``total_keys``, ``failed_keys``, and the net and gross difference per group."""
    return details.groupBy(*group_cols).agg(
        F.count("*").alias("total_keys"),
        F.count_if(~F.col("passed")).alias("failed_keys"),
        F.sum(_signed_diff()).alias("net_diff"),
        F.sum(F.abs(_signed_diff())).alias("gross_diff"),
    )


def roll_up(totals: DataFrame, levels: Mapping[str, str]) -> DataFrame:
    """Compute subtotals at each level of a hierarchy, plus a grand total.

    ``levels`` maps level names to columns, coarsest first. ``grain`` holds each row's level, which
    distinguishes a subtotal from a group with a null key. The grand total row is always returned,
    with zeros for empty input.
    """
    level_cols = list(levels.values())
    measure_cols = [name for name in totals.columns if name not in level_cols]
    grain = F.get(F.lit([*reversed(levels), "all"]), F.bit_count(F.grouping_id()))
    zero_row = totals.sparkSession.range(0, 1, 1, 1).select(
        *(F.lit(0).alias(n) for n in measure_cols)
    )
    rolled_up = (
        union_all([totals.withColumn("_given", F.lit(True)), zero_row])
        .rollup(*level_cols)
        .agg(grain.alias("grain"), F.max("_given").alias("_given"), *sums(measure_cols))
    )
    return rolled_up.filter("_given OR grain = 'all'").select(
        "grain", *level_cols, *measure_cols
    )


def find_failure_streaks(
    details: DataFrame, item_cols: Sequence[str], month_col: str, min_months: int = 2
) -> DataFrame:
    """Find streaks of consecutive failing months per item, with each streak's gross difference."""
    failures = _filter_valid_months(details, month_col).filter("NOT passed")
    streak_id = F.col("month_no") - F.row_number().over(
        Window.partitionBy(*item_cols).orderBy("month_no")
    )
    return (
        failures.withColumn("run", streak_id)
        .groupBy(*item_cols, "run")
        .agg(
            F.min(month_col).alias("first_month"),
            F.max(month_col).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum(F.abs(_signed_diff())).alias("gross_diff"),
        )
        .filter(F.col("month_count") >= min_months)
        .drop("run")
    )


def find_boundary_shifts(
    details: DataFrame,
    item_cols: Sequence[str],
    month_col: str,
    tolerance: Decimal,
    threshold: Decimal = Decimal(1),
) -> DataFrame:
    """Find differences above ``threshold`` that are offset for the same item in the next month."""
    diffs = _filter_valid_months(details, month_col).withColumn("gap", _signed_diff())
    candidates = diffs.filter(F.abs("gap") > threshold - tolerance)
    next_row = F.lead(F.struct("month_no", month_col, "gap")).over(
        Window.partitionBy(*item_cols).orderBy("month_no")
    )
    return (
        candidates.withColumn("next", next_row)
        .filter(
            (F.abs("gap") > threshold)
            & (F.col("next.month_no") == F.col("month_no") + 1)
        )
        .filter(F.abs(F.col("gap") + F.col("next.gap")) <= tolerance)
        .select(
            *item_cols,
            month_col,
            F.col("next")[month_col].alias("next_month"),
            "gap",
            F.col("next.gap").alias("next_gap"),
        )
    )


def find_pareto_contributors(
    details: DataFrame,
    group_col: str,
    item_cols: Sequence[str],
    tolerance: Decimal,
    min_share: Decimal = Decimal("0.8"),
) -> DataFrame:
    """Return each group's largest differences that together reach ``min_share`` of its total.

    Only absolute differences above ``tolerance`` are counted.
    """
    diffs = materialize(
        details.select(
            group_col, *item_cols, F.abs(_signed_diff()).alias("gap")
        ).filter(F.col("gap") > tolerance)
    )
    ordered = with_position(
        diffs, [group_col], [F.desc("gap"), *map(F.asc_nulls_last, item_cols)]
    )
    running_totals = running_sum(
        ordered.withColumn("one", F.lit(1)),
        [group_col],
        "position",
        {"place": "one", "so_far": "gap"},
    )
    group_totals = stage(diffs.groupBy(group_col).agg(F.sum("gap").alias("total")))
    diff, cumulative_diff, total_diff = (
        F.col(name).cast(AMOUNT) for name in ("gap", "so_far", "total")
    )
    return (
        lookup_join(running_totals, group_totals, [group_col], nulls_match=True)
        .filter(cumulative_diff - diff < total_diff * min_share)
        .select(
            group_col,
            "place",
            *item_cols,
            "gap",
            (cumulative_diff.cast("double") / total_diff.cast("double")).alias(
                "cumulative_share"
            ),
        )
    )


def classify_failure_causes(
    details: DataFrame, target_records: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return the failed detail rows, each labelled with the first matching ``cause``.

    To detect repeated loads, ``target_records`` is deduplicated ignoring ``loaded_at`` and
    re-aggregated, but only for keys that no other cause explains.
    """
    source = F.col("source_value")
    target = F.col("target_value")

    def is_close(left: Column, right: Column) -> Column:
        return verdicts.is_within_tolerance(left, right, comparison.tolerance)

    initial_cause = (
        F.when(F.col("presence") != verdicts.BOTH, F.col("presence"))
        .when(source.isNull() | target.isNull(), "null_value")
        .when(verdicts.is_within_tolerance(source, target, ROUNDING_LIMIT), "rounding")
        .when(is_close(source, -target), "sign_flip")
        .when(is_close(source, target * UNIT_FACTOR), "unit_scale")
        .when(is_close(target, source * UNIT_FACTOR), "unit_scale")
        .when(is_close(source, target * F.col("source_rows")), "repeated_source")
    )
    failures = materialize(
        details.filter("NOT passed").withColumn("cause", initial_cause)
    )

    keys = comparison.keys
    metrics = comparison.metrics
    unexplained_keys = stage(
        failures.filter(F.isnull("cause")).select(*keys).distinct()
    )
    join_keys = {name: as_text(target_col) for name, target_col in keys.items()}
    matched_records = lookup_join(
        target_records, unexplained_keys, join_keys, "left_semi", nulls_match=True
    )
    deduplicated_sums = sum_to_grain(
        matched_records.drop("loaded_at").distinct(), keys, metrics.values()
    ).select(
        "key.*", F.map_from_arrays(F.lit(list(metrics)), "sums").alias("loaded_once")
    )
    is_repeated_load = is_close(
        source, F.try_element_at("loaded_once", F.col("metric"))
    )
    cause = F.coalesce(
        "cause", F.when(is_repeated_load, "repeated_load"), F.lit("unexplained")
    )
    classified = lookup_join(
        failures, deduplicated_sums, list(keys), nulls_match=True
    ).withColumn("cause", cause)
    return classified.drop("loaded_once")


def count_failures_by_tolerance(
    details: DataFrame, comparison: Comparison, tolerances_cents: Sequence[int]
) -> DataFrame:
    """Count the keys that would fail per metric and tolerance (in hundredths), in a single pass.

    ``uncomparable_keys`` fail at any tolerance: they are one-sided or have exactly one null sum.
    """
    all_metrics = create_literal_df(
        details.sparkSession, [(m,) for m in comparison.metrics], "metric string"
    )
    over_tolerance_counts = (
        F.count_if(F.col("diff") > Decimal(cents) / 100) for cents in tolerances_cents
    )
    return (
        union_all([details, all_metrics])
        .groupBy("metric")
        .agg(
            F.count("presence").alias("total_keys"),
            F.count_if(F.isnull("diff") & ~F.col("passed")).alias("uncomparable_keys"),
            F.map_from_arrays(
                F.lit(list(tolerances_cents)), F.array(*over_tolerance_counts)
            ).alias("beyond"),
        )
        .select("*", F.explode("beyond").alias("tolerance_cents", "too_far"))
        .select(
            "metric",
            "tolerance_cents",
            "total_keys",
            (F.col("too_far") + F.col("uncomparable_keys")).alias("failed_keys"),
            "uncomparable_keys",
        )
    )


def draw_stratified_sample(
    details: DataFrame,
    key_cols: Sequence[str],
    strata_cols: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Randomly sample up to ``sample_size`` keys per stratum and ``outcome`` for manual review.

    Sampling uses a seeded hash, so it is deterministic regardless of row order. ``weight`` is the
    number of keys that each sampled key represents.
    """
    outcome = (
        F.when(F.col("presence") != verdicts.BOTH, F.col("presence"))
        .when(F.col("passed"), "passed")
        .otherwise("mismatch")
    )
    population = materialize(
        details.select(
            *key_cols, outcome.alias("outcome"), "source_value", "target_value"
        )
    )
    group_cols = [*strata_cols, "outcome"]
    sample_hash = F.xxhash64(F.lit(seed), *key_cols, *map(F.isnull, key_cols))
    sample = top_n_per_group(
        population, group_cols, [sample_hash, *key_cols], sample_size
    ).drop("place")
    stratum_sizes = population.groupBy(*group_cols).agg(
        F.count("*").alias("stratum_keys")
    )
    weight = F.col("stratum_keys") / F.least("stratum_keys", F.lit(sample_size))
    return lookup_join(sample, stratum_sizes, group_cols, nulls_match=True).withColumn(
        "weight", weight
    )


def _signed_diff() -> Column:
    return verdicts.signed_diff(F.col("source_value"), F.col("target_value"))


def _filter_valid_months(details: DataFrame, month_col: str) -> DataFrame:
    """Add ``month_no`` and drop rows without a valid month.

    Each item has one row per month, so window partitions by item stay small.
    """
    return details.withColumn("month_no", to_month_index(month_col)).filter(
        F.isnotnull("month_no")
    )

"""Summary counts and sort orders for comparison details."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import quoted, union_all
from crossfoot.functions import verdicts
from crossfoot.operators.compare import Comparison, align, key_verdicts, reconcile
from crossfoot.operators.ordering import top_n_per_group

# Round rates to this many decimal places for ranking, so floating-point error does not break ties.
RATE_SCALE = 9
RANK_RATE = "_rank_rate"


def metric_summary(
    details_df: DataFrame, comparison: Comparison, groups_df: DataFrame | None = None
) -> DataFrame:
    """Count the total, failed, source-only, target-only and above-threshold keys per metric.

    ``groups_df`` holds the values of additional detail columns to group by. Every combination of
    metric and group gets a row; those without keys have zero counts and pass.
    """
    groups_df = (
        details_df.sparkSession.range(0, 1, 1, 1).select()
        if groups_df is None
        else groups_df
    )
    sources, targets = (
        F.lit(list(names)) for names in zip(*comparison.reported.items())
    )
    expected_df = groups_df.withColumn("metric", F.explode(sources))
    return (
        union_all([details_df, expected_df])
        .groupBy(*groups_df.columns, F.col("metric").alias("source_field"))
        .agg(*verdict_counts(), F.count_if("is_exception").alias("exception_keys"))
        .select(
            *groups_df.columns,
            "source_field",
            F.map_from_arrays(sources, targets)[F.col("source_field")].alias(
                "target_field"
            ),
            "total_keys",
            "failed_keys",
            "source_only_keys",
            "target_only_keys",
            "exception_keys",
            (F.col("failed_keys") == 0).alias("passed"),
        )
    )


def summarize_verdicts(
    verdicts_df: DataFrame, groups_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate ``presence`` and ``passed`` into counts and a verdict, overall or per group."""
    group_cols = [] if groups_df is None else groups_df.columns
    df = verdicts_df if groups_df is None else union_all([verdicts_df, groups_df])
    return (
        df.groupBy(*group_cols)
        .agg(*verdict_counts())
        .withColumn("passed", F.col("failed_keys") == 0)
    )


def case_summary(
    source_df: DataFrame, target_df: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return a single row with the counts and overall verdict for a comparison.

    Counts keys by default. If metrics have their own grains there is no common key, so it counts
    (key, metric) pairs instead. The ``unit`` column indicates which was counted.
    """
    if comparison.metric_keys:
        unit = "key_metric"
        verdicts_df = reconcile(source_df, target_df, comparison)
    else:
        unit = "key"
        verdicts_df = key_verdicts(align(source_df, target_df, comparison), comparison)
    return summarize_verdicts(verdicts_df).select(F.lit(unit).alias("unit"), "*")


def verdict_counts() -> list[Column]:
    """Build the count aggregates for all summaries. Rows with a null ``presence`` are not counted."""
    presence = F.col("presence")
    return [
        F.count(presence).alias("total_keys"),
        F.count_if(~F.col("passed")).alias("failed_keys"),
        F.count_if(presence == verdicts.SOURCE_ONLY).alias("source_only_keys"),
        F.count_if(presence == verdicts.TARGET_ONLY).alias("target_only_keys"),
    ]


def failures_first_order(keys: Iterable[str]) -> list[Column]:
    """Return the detail sort order: failures first, then keys by code point with nulls last."""
    return [F.asc("passed"), *(F.asc_nulls_last(quoted(key)) for key in keys)]


def with_rank_rate(details_df: DataFrame) -> DataFrame:
    """Precompute the rounded rate used to rank reports, to avoid rounding on each sort comparison."""
    return details_df.withColumn(RANK_RATE, F.round("diff_rate", RATE_SCALE))


def worst_first_order(keys: Iterable[str]) -> list[Column]:
    """Return the report sort order: highest rate first, then ``failures_first_order``.

    Requires the column added by ``with_rank_rate``.
    """
    return [F.desc_nulls_last(RANK_RATE), *failures_first_order(keys)]


def get_worst_keys(details_df: DataFrame, keys: Iterable[str], n: int) -> DataFrame:
    """Return the ``n`` keys with the highest difference rate per metric, ranked in ``place``."""
    worst_df = top_n_per_group(
        with_rank_rate(details_df), ["metric"], worst_first_order(keys), n
    )
    return worst_df.drop(RANK_RATE)

"""Greedy searches for the slices and grains that best isolate reconciliation failures.

Each step runs as a distributed aggregation; only its top candidates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crossfoot.frames import create_literal_df
from crossfoot.functions import verdicts
from crossfoot.functions.numbers import sum_amounts
from crossfoot.operators.compare import Comparison
from crossfoot.operators.ordering import top_n_per_group
from crossfoot.operators.rollups import sums
from crossfoot.storage import materialize

SHOP_SLICE_KIND = "shop"
COVER_SCHEMA = (
    "round_no int, sid string, slice_kind string, slice_value string, "
    "failed_checks bigint, passed_checks bigint"
)
GRAIN_SCHEMA = (
    "level int, grain string, added_key string, total_keys bigint, failed_keys bigint, "
    "one_sided_keys bigint, suspect_rows bigint, suspect_share double, gross_diff double, "
    "chosen boolean, best boolean"
)


def find_failure_slices(
    details: DataFrame, dimensions: Mapping[str, str], max_slices: int = 10
) -> DataFrame:
    """Greedily select the slices with the highest gain (failed checks minus passed checks).

    A slice is a whole shop, or a shop's checks with one value of a dimension column. ``dimensions``
    maps slice kinds to columns, in tie-break order. Selected checks are excluded from later rounds.

    Slices never span shops, so only shops with the best initial slices can be selected, and each
    selection only requires rescoring its own shop.
    """
    dimension_cols = list(dimensions.values())
    kind_names = [SHOP_SLICE_KIND, *dimensions]
    checks = details.filter(F.isnotnull("sid")).select("sid", *dimension_cols, "passed")
    candidates = _find_best_slices(checks, dimension_cols, max_slices)
    partially_covered_shops = [row.sid for row in candidates if row.kind > 0]
    checks = materialize(checks.filter(F.col("sid").isin(partially_covered_shops)))
    selected: list[Row] = []
    while candidates and len(selected) < max_slices:
        best = min(candidates, key=lambda row: (-row.gain, row.kind, row.sid))
        candidates.remove(best)
        selected.append(best)
        if best.kind > 0 and len(selected) < max_slices:
            remaining = checks.filter(F.col("sid") == best.sid)
            for shop_slice in (row for row in selected if row.sid == best.sid):
                remaining = remaining.filter(
                    ~F.col(dimension_cols[shop_slice.kind - 1]).eqNullSafe(
                        shop_slice.value
                    )
                )
            candidates += _find_best_slices(remaining, dimension_cols, 1)
    rows = [
        (
            round_no,
            row.sid,
            kind_names[row.kind],
            row.value,
            row.failed,
            row.failed - row.gain,
        )
        for round_no, row in enumerate(selected, start=1)
    ]
    return create_literal_df(details.sparkSession, rows, COVER_SCHEMA)


def search_grains(
    details: DataFrame,
    comparison: Comparison,
    base_grain: Sequence[str],
    min_gain: float = 0.01,
) -> DataFrame:
    """Greedily add keys to ``base_grain`` while doing so isolates the differences further.

    ``details`` compares one metric at the finest grain. The search minimises the number of rows
    under failed keys (``suspect_rows``), since those need manual review. A key that is poorly
    populated on one side produces one-sided rows, so it scores worse and is not selected. The
    search stops when no key reduces the suspect rows by more than the fraction ``min_gain``.

    Returns every grain evaluated. ``chosen`` marks the grain selected at each level and ``best``
    marks the final selection.
    """
    measure_cols = ("source_value", "target_value", "source_rows", "target_rows")
    finest_grain_df = materialize(details.select(*comparison.keys, *measure_cols))
    grain = list(base_grain)
    (current_score,) = _score_grains(finest_grain_df, comparison, grain, [None])
    trials, selected_scores = [(0, grain, current_score)], [current_score]
    while candidate_keys := [key for key in comparison.keys if key not in grain]:
        scores = _score_grains(finest_grain_df, comparison, grain, candidate_keys)
        trials += [
            (len(selected_scores), [*grain, score.added_key], score) for score in scores
        ]
        best_score = min(
            scores, key=lambda score: (score.suspect_rows, score.total_keys)
        )
        if best_score.suspect_rows >= current_score.suspect_rows * (1 - min_gain):
            break
        grain, current_score = [*grain, best_score.added_key], best_score
        selected_scores.append(best_score)
    rows = [
        (
            level,
            ",".join(keys),
            *score,
            score in selected_scores[level : level + 1],
            score is current_score,
        )
        for level, keys, score in trials
    ]
    return create_literal_df(details.sparkSession, rows, GRAIN_SCHEMA)


def _find_best_slices(
    checks: DataFrame, dimension_cols: Sequence[str], max_shops: int
) -> list[Row]:
    """Return the best positive-gain slice for each of the top ``max_shops`` shops."""
    slice_values = F.array(F.lit(None), *dimension_cols)
    slices = (
        checks.select(
            "sid", "passed", F.posexplode(slice_values).alias("kind", "value")
        )
        .filter("kind = 0 OR value IS NOT NULL")
        .groupBy("sid", "kind", "value")
        .agg(
            F.count_if(~F.col("passed")).alias("failed"),
            F.sum(F.when(F.col("passed"), -1).otherwise(1)).alias("gain"),
        )
        .filter("gain > 0")
    )
    order_by = [F.desc("gain"), "kind", "sid", "value"]
    candidates = (
        slices
        if max_shops == 1
        else top_n_per_group(slices, ["sid"], order_by, 1).drop("place")
    )
    return candidates.orderBy(*order_by).take(max_shops)


def _score_grains(
    finest_grain_df: DataFrame,
    comparison: Comparison,
    grain: Sequence[str],
    candidate_keys: Sequence[str | None],
) -> list[Row]:
    """Score ``grain`` extended with each candidate key, in a single pass."""
    key_values = F.array(*(F.col(key) if key else F.lit("") for key in candidate_keys))
    source = F.col("source_value")
    target = F.col("target_value")
    presence = verdicts.presence(F.col("source_rows"), F.col("target_rows"))
    failed = ~verdicts.passes_reconciliation(
        source, target, presence, comparison.tolerance
    )
    row_count = F.col("source_rows") + F.col("target_rows")
    suspect_rows = F.sum(F.when(failed, row_count).otherwise(0))
    measures: dict[str, Column] = {
        "total_keys": F.count("*"),
        "failed_keys": F.count_if(failed),
        "one_sided_keys": F.count_if(presence != verdicts.BOTH),
        "suspect_rows": suspect_rows,
        "suspect_share": suspect_rows / F.sum(row_count),
        "gross_diff": F.sum(F.abs(verdicts.signed_diff(source, target))).cast("double"),
    }
    scores = (
        finest_grain_df.select("*", F.posexplode(key_values).alias("_option", "_value"))
        .groupBy(*grain, "_option", "_value")
        .agg(
            *(
                sum_amounts(name).alias(name)
                for name in ("source_value", "target_value")
            ),
            *sums(["source_rows", "target_rows"]),
        )
        .groupBy("_option")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )
    scores_by_index = {index: values for index, *values in scores.collect()}
    score_row = Row("added_key", *measures)
    return [
        score_row(key, *scores_by_index.get(index, [0] * len(measures)))
        for index, key in enumerate(candidate_keys)
    ]

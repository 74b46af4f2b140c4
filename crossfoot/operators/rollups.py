"""Roll up daily warehouse rows: sum flows (additive metrics) and take the latest states (snapshots).

Each rollup is one aggregation with a partial step before the shuffle, so hot keys cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import quoted


def totals(
    df: DataFrame, keys: Sequence[Column | str], metrics: Iterable[str]
) -> DataFrame:
    """Sum numeric columns per key. Null keys form their own group; all-null values sum to null."""
    return df.groupBy(*keys).agg(*sums(metrics))


def sums(metrics: Iterable[str]) -> list[Column]:
    """Build a sum expression for each column, aliased to the original column name."""
    return [F.expr(f"sum({name}) AS {name}") for name in map(quoted, metrics)]


def aggregate_states_and_flows(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    flow_cols: Iterable[str] = (),
) -> DataFrame:
    """Take ``order_by`` and ``state_cols`` from each key's latest row, and sum ``flow_cols``.

    The latest row is the maximum by ``order_by`` and then ``state_cols``, with nulls lowest, so
    ties are broken deterministically. Nulls in that row are preserved. Supports streaming input.
    """
    latest = F.max(F.struct(*order_by, *state_cols)).alias("_latest")
    aggregated_df = df.groupBy(*keys).agg(latest, *sums(flow_cols))
    return aggregated_df.select(
        *(
            "_latest.*" if name == "_latest" else quoted(name)
            for name in aggregated_df.columns
        )
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, breaking ties by the remaining columns in descending order."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return aggregate_states_and_flows(df, keys, order_by, other_cols).select(
        *df.columns
    )

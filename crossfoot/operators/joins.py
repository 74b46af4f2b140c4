"""Lookup joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame

from crossfoot.frames import column, with_computed_once


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, Column | str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row, or very few rows, per key.

    ``on`` lists join keys with the same name on both sides, or maps each lookup key to a column or
    expression over ``df``. The lookup table's key columns are dropped from the result. ``where``
    is an additional join condition.

    No broadcast is forced: Spark broadcasts the lookup table if its measured size is small enough.
    Otherwise adaptive query execution (AQE) splits skewed partitions across tasks. That requires
    both sides to come directly from a shuffle, which plain equality on a freshly aggregated table
    would prevent; null-safe equality always introduces its own shuffles.
    """
    join_keys = on if isinstance(on, Mapping) else {name: name for name in on}
    aliases = {name: f"_lookup_{index}" for index, name in enumerate(join_keys)}
    lookup_df = lookup_df.withColumnsRenamed(aliases)
    if not nulls_match:
        lookup_df = lookup_df.dropna(subset=list(aliases.values()))
    conditions, temp_cols = [], []
    for name, left_key in join_keys.items():
        if isinstance(left_key, Column):
            # Precompute the key, or the sort before the join would re-evaluate it per comparison.
            temp_cols.append(f"{aliases[name]}_probe")
            df = with_computed_once(df, temp_cols[-1], left_key)
            left_key = temp_cols[-1]
        conditions.append(column(left_key).eqNullSafe(column(aliases[name])))
    if where is not None:
        conditions.append(where)
    return df.join(lookup_df, reduce(and_, conditions), how).drop(
        *aliases.values(), *temp_cols
    )

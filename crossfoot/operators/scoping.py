"""Filter rows to the scope of a check."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.functions.text import clean_key, scope_key
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.screens import RowFilter, update_keep_flag


def filter_to_scope(
    df: DataFrame, scope_df: DataFrame, on: Sequence[tuple[Column | str, Column | str]]
) -> DataFrame:
    """Keep rows whose keys exist in ``scope_df``, compared as trimmed strings; blanks never match.

    ``on`` pairs each join key in ``df`` with the corresponding key in ``scope_df``.
    """
    aliases = [f"scope_{index}" for index in range(len(on))]
    allowed_df = scope_df.select(
        *(scope_key(key).alias(name) for name, (_, key) in zip(aliases, on))
    )
    join_keys = {name: scope_key(key) for name, (key, _) in zip(aliases, on)}
    return lookup_join(df, allowed_df.distinct(), join_keys, "left_semi")


def filter_to_shops(df: DataFrame, shops_df: DataFrame, key: str = "sid") -> DataFrame:
    """Keep rows for the shops in ``shops_df``. This may shuffle, so aggregate first if possible."""
    return filter_to_scope(df, shops_df, [(key, "sid")])


@RowFilter
def restrict_to_listings(
    records: DataFrame,
    listed: DataFrame,
    item: str,
    *,
    request_shops: Column | None = None,
    owners: DataFrame | None = None,
) -> DataFrame:
    """Keep records whose ``sid`` and item are listed for one of the shops in their request.

    A response covers every shop the account can access, so this avoids double-counting shared shops.

    Args:
        listed: Distinct ``request_sid``, ``sid`` and ``item``, as from ``listings.listed_items``.
        item: Name of the product column in ``records``.
        request_shops: Array of the shop IDs specified in each record's request.
        owners: Maps each ``sid`` to its owning ``account_id``. A request with no shops defaults to
            the shops its account owns; without ``owners``, all of its records are dropped.
    """
    shops = F.array().cast("array<string>") if request_shops is None else request_shops
    aggregates = [F.collect_set("request_sid").alias("_listed_for")]
    in_request = F.arrays_overlap(shops, "_listed_for")
    if owners is not None:
        listed = lookup_join(
            listed, owners.select("sid", "account_id"), {"sid": "request_sid"}
        )
        aggregates.append(F.collect_set("account_id").alias("_owners"))
        has_no_shops = F.zeroifnull(F.array_size(shops)) == 0
        in_request |= has_no_shops & F.array_contains("_owners", F.col("account_id"))
    join_keys = {"sid": clean_key("sid"), "item": clean_key(item)}
    joined_df = lookup_join(
        records, listed.groupBy("sid", "item").agg(*aggregates), join_keys
    )
    return update_keep_flag(joined_df, in_request).drop("_listed_for", "_owners")


def with_constant_keys(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Add missing key columns, such as the requested period, as literals. Never overwrites."""
    missing_cols = {
        name: F.lit(value)
        for name, value in constants.items()
        if value is not None and name not in df.columns
    }
    return df.withColumns(missing_cols)

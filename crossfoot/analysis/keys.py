"""Diagnose discrepancies caused by join keys and scope filters rather than metric values."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.functions import verdicts
from crossfoot.functions.numbers import AMOUNT
from crossfoot.functions.text import (
    as_text,
    is_placeholder,
    match_key,
    clean_key,
    scope_key,
)
from crossfoot.operators.cleaning import drop_placeholder_keys
from crossfoot.operators.compare import sum_to_grain
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.similarity import find_similar_pairs
from crossfoot.storage import materialize


def find_spelling_variants(
    source: DataFrame, target: DataFrame, item_col: str
) -> DataFrame:
    """Find item keys within each shop that differ only in case or whitespace."""
    normalized_keys = {
        "scope_key": scope_key(item_col),
        "match_key": match_key(item_col),
    }
    spellings = materialize(
        _count_spellings(source, target, item_col).withColumns(normalized_keys)
    )
    spellings = spellings.dropna(subset=["sid", "scope_key"])
    counts = spellings.groupBy("sid", "match_key").agg(
        F.count("*").alias("spelling_count")
    )
    return lookup_join(
        spellings, counts.filter("spelling_count > 1"), ["sid", "match_key"], "inner"
    )


def find_fuzzy_matches(
    source: DataFrame, target: DataFrame, item_col: str
) -> DataFrame:
    """Match each source-only item to the closest target-only item.

    Candidates are items in the same shop within edit distance 2, ignoring case and whitespace.
    Spellings are deduplicated on their normalized form before matching to avoid join fan-out.
    """
    derived_cols = {
        "text": match_key(item_col),
        "usable": ~(is_placeholder("sid") | is_placeholder(item_col)),
    }
    spellings = _count_spellings(source, target, item_col).filter(
        "source_rows = 0 OR target_rows = 0"
    )
    unmatched = materialize(spellings.withColumns(derived_cols)).filter("usable")
    source_only = unmatched.filter("target_rows = 0")
    target_only = (
        unmatched.filter("source_rows = 0")
        .groupBy("sid", "text")
        .agg(F.min(item_col).alias("spelling"), F.count("*").alias("spellings"))
    )
    pairs = find_similar_pairs(
        source_only.select("sid", "text").distinct(), target_only, ["sid"]
    )
    best_matches = (
        lookup_join(pairs, target_only, {"sid": "sid", "text": "right_text"})
        .groupBy("sid", "left_text")
        .agg(
            F.min(F.struct("distance", "spelling")).alias("best"),
            F.sum("spellings").alias("candidate_count"),
        )
    )
    return lookup_join(
        source_only, best_matches, {"sid": "sid", "left_text": "text"}, "inner"
    ).select(
        "sid",
        F.col(item_col).alias(f"source_{item_col}"),
        F.col("best.spelling").alias(f"target_{item_col}"),
        "best.distance",
        "candidate_count",
    )


def compute_fingerprints(
    df: DataFrame, block_cols: Sequence[str], item_col: str, metric_cols: Sequence[str]
) -> DataFrame:
    """Compute a key count (``keys``) and a 128-bit ``fingerprint`` for each block of one side.

    Each side is fingerprinted independently, so two systems only need to exchange these rows. The
    result ignores row order and number formatting; null is distinct from empty string and zero.
    """
    aggregated = sum_to_grain(
        df, {name: name for name in (*block_cols, item_col)}, metric_cols
    )
    digest = F.md5(F.to_json(F.struct(F.col("key")[item_col].alias("item"), "sums")))
    digest_halves = (
        F.conv(F.substring("digest", start, 16), 16, -10).cast("long")
        for start in (1, 17)
    )
    fingerprint = F.concat(
        *(F.lpad(F.hex(F.bit_xor(half)), 16, "0") for half in digest_halves)
    )
    return (
        aggregated.withColumn("digest", digest)
        .groupBy(
            F.struct(*(F.col("key")[name].alias(name) for name in block_cols)).alias(
                "block"
            )
        )
        .agg(F.count("*").alias("keys"), fingerprint.alias("fingerprint"))
    )


def compare_fingerprints(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compare fingerprints and set each block's ``status`` to equal, different or one-sided."""
    left, right = (
        df.withColumnsRenamed(
            {"keys": f"{side}_keys", "fingerprint": f"{side}_fingerprint"}
        )
        for side, df in (("source", source), ("target", target))
    )
    status = (
        F.when(F.isnull("target_keys"), verdicts.SOURCE_ONLY)
        .when(F.isnull("source_keys"), verdicts.TARGET_ONLY)
        .when(F.col("source_fingerprint") == F.col("target_fingerprint"), "equal")
        .otherwise("different")
    )
    return left.join(right, "block", "full").select(
        "block.*",
        *(F.zeroifnull(name).alias(name) for name in ("source_keys", "target_keys")),
        status.alias("status"),
        "source_fingerprint",
        "target_fingerprint",
    )


def summarize_scope_exclusions(
    target: DataFrame,
    source: DataFrame,
    shops: DataFrame,
    item_col: str,
    amount_col: str,
) -> DataFrame:
    """Count and sum the target rows that scoping would exclude, per shop, month and ``reason``.

    Both sides must have ``sid``, ``report_month`` and ``item_col``. The target is aggregated before
    each join, first by item and then by shop and month, to avoid skew from large shops.
    """
    month_keys = {"sid": as_text("sid"), "report_month": "report_month"}
    source_keys = materialize(
        source.select(
            *(scope_key(name).alias(name) for name in (*month_keys, item_col))
        ).distinct()
    )
    agg_exprs = (F.sum("row_count").alias("row_count"), F.sum("amount").alias("amount"))
    item_totals = target.groupBy(*month_keys, clean_key(item_col).alias(item_col)).agg(
        F.count("*").alias("row_count"), F.sum(amount_col).alias("amount")
    )
    flagged = lookup_join(
        item_totals,
        source_keys.withColumn("has_item", F.lit(True)),
        {**month_keys, item_col: item_col},
    )
    monthly_totals = flagged.groupBy(
        *month_keys, F.isnull(item_col).alias("no_item"), "has_item"
    ).agg(*agg_exprs)

    source_months = (
        source_keys.select(*month_keys).distinct().withColumn("has_month", F.lit(True))
    )
    authorised_shops = (
        shops.select("sid").distinct().withColumn("authorised", F.lit(True))
    )
    reason = (
        F.when(F.col("no_item") | F.isnull("sid") | F.isnull("report_month"), "bad_key")
        .when(F.isnull("authorised"), "unauthorised_shop")
        .when(F.isnull("has_month"), "shop_not_in_source")
        .when(F.isnull("has_item"), "item_not_in_source")
    )
    return (
        lookup_join(
            lookup_join(monthly_totals, source_months, month_keys),
            authorised_shops,
            ["sid"],
        )
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .groupBy(*month_keys, "reason")
        .agg(*agg_exprs)
    )


def find_account_conflicts(
    records: DataFrame, key_cols: Sequence[str], metric_col: str, tolerance: Decimal
) -> DataFrame:
    """Find keys reported by multiple accounts, with a conflict flag and the overcount if summed."""
    cleaned = drop_placeholder_keys(records, key_cols).withColumns(
        {key: scope_key(key) for key in key_cols}
    )
    aggregated = sum_to_grain(
        cleaned, {name: name for name in (*key_cols, "account_id")}, [metric_col]
    )
    account_totals = aggregated.selectExpr(
        "key.*", "zeroifnull(sums[0]) AS amount"
    ).withColumn("account_id", F.col("account_id").cast("long"))
    overcount = F.sum("amount").try_cast(AMOUNT) - F.min_by("amount", "account_id")
    return (
        account_totals.groupBy(*key_cols)
        .agg(
            F.count("*").alias("account_count"),
            F.min("account_id").alias("first_account_id"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            (F.max("amount") - F.min("amount") > tolerance).alias("conflict"),
            overcount.alias("overcount"),
        )
        .filter("account_count > 1")
    )


def _count_spellings(source: DataFrame, target: DataFrame, item_col: str) -> DataFrame:
    """Count source and target rows per shop and exact item spelling."""
    sides = {"source_rows": source, "target_rows": target}
    combined = union_all(
        df.select(scope_key("sid").alias("sid"), item_col, F.lit(True).alias(name))
        for name, df in sides.items()
    )
    return combined.groupBy("sid", item_col).agg(
        *(F.count(name).alias(name) for name in sides)
    )

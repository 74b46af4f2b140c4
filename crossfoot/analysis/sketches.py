"""Mergeable sketches for approximate checks that avoid a full comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import create_literal_df, union_all
from crossfoot.functions.text import as_text
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import materialize, save_table

ALL_MONTHS = "all"
# 2^14 registers take about 8 KB and give a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 32 bits per key, with 8 set in one word, give a false positive rate of about 1 in 3,000.
FILTER_BITS_PER_KEY = 32
FILTER_NUM_HASHES = 8


def build_key_sketches(df: DataFrame, keys: Sequence[str], month: Column) -> DataFrame:
    """Return the row count (``rows``) and a HyperLogLog key ``sketch`` per ``report_month``."""
    keys_df = df.select(month.alias("report_month"), *keys).dropna()
    sketch = F.hll_sketch_agg(F.xxhash64(*map(as_text, keys)), SKETCH_PRECISION)
    return keys_df.groupBy("report_month").agg(
        F.count("*").alias("rows"), sketch.alias("sketch")
    )


def estimate_key_overlap(
    source_sketches: DataFrame, target_sketches: DataFrame
) -> DataFrame:
    """Estimate source, target, union and intersection key counts, per month and overall."""
    sides = {"source": source_sketches, "target": target_sketches}
    tagged_df = union_all(
        df.withColumn("side", F.lit(side)) for side, df in sides.items()
    )
    rollup_df = tagged_df.withColumn(
        "report_month", F.explode(F.array("report_month", F.lit(ALL_MONTHS)))
    )
    all_months_df = create_literal_df(
        tagged_df.sparkSession, [(ALL_MONTHS,)], "report_month string"
    )

    def get_side_column(side: str, name: str) -> Column:
        return F.when(F.col("side") == side, F.col(name))

    def estimate_cardinality(sketch: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(sketch, allowDifferentLgConfigK=True)
        )

    intersection_size = (
        F.col("source_keys") + F.col("target_keys") - F.col("union_keys")
    )
    return (
        union_all([rollup_df, all_months_df])
        .groupBy("report_month")
        .agg(
            *(
                F.zeroifnull(F.sum(get_side_column(side, "rows"))).alias(f"{side}_rows")
                for side in sides
            ),
            *(
                estimate_cardinality(get_side_column(side, "sketch")).alias(
                    f"{side}_keys"
                )
                for side in sides
            ),
            estimate_cardinality(F.col("sketch")).alias("union_keys"),
        )
        .withColumn("shared_keys", F.greatest(intersection_size, F.lit(0)))
    )


def estimate_diff_quantiles(
    details_df: DataFrame, tolerance: Decimal, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the count, max and approximate quantiles of diffs above the tolerance, per metric."""
    estimates = F.percentile_approx("diff", list(quantiles.values()), QUANTILE_ACCURACY)
    return (
        details_df.filter(F.col("diff") > tolerance)
        .select("metric", F.col("diff").cast("double"))
        .groupBy("metric")
        .agg(
            F.count("*").alias("diff_count"),
            F.max("diff").alias("max_diff"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


class KeyBloomFilter:
    """A persisted Bloom filter of one side's keys, with a separate filter per scope.

    All bits of a key are in one 64-bit word, and each word is a table row. Probing is an evenly
    distributed join, so the filter does not have to fit in a single machine's memory.
    """

    def __init__(self, scopes: DataFrame, words: DataFrame) -> None:
        self._scopes = scopes
        self._words = words
        self._scope = [name for name in scopes.columns if name != "word_count"]

    @classmethod
    def build(
        cls, df: DataFrame, scope_cols: Sequence[str], key: str, output_dir: str
    ) -> KeyBloomFilter:
        """Build and persist the filter, sized for the number of distinct keys in each scope."""
        hashes_df = materialize(
            df.select(*scope_cols, _key_hash(key).alias("_hash")).distinct()
        )
        word_count = F.ceil(F.count("*") * FILTER_BITS_PER_KEY / 64).alias("word_count")
        scopes = save_table(
            hashes_df.groupBy(*scope_cols).agg(word_count), f"{output_dir}/scopes"
        )
        words = (
            _with_word_and_mask(lookup_join(hashes_df, scopes, scope_cols))
            .groupBy(*scope_cols, "word")
            .agg(F.bit_or("mask").alias("bits"))
        )
        saved_words = save_table(
            words.sortWithinPartitions(*scope_cols, "word"), f"{output_dir}/words"
        )
        return cls(scopes, saved_words)

    def absent(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows in known scopes whose key is definitely not in the filter."""
        hashed_df = df.withColumn("_hash", _key_hash(key))
        probe_df = _with_word_and_mask(
            lookup_join(hashed_df, self._scopes, self._scope, "inner")
        )
        joined_df = lookup_join(probe_df, self._words, [*self._scope, "word"])
        might_contain = F.zeroifnull("bits").bitwiseAND(F.col("mask")) == F.col("mask")
        return joined_df.filter(~might_contain).select(*df.columns)


def _key_hash(key: str) -> Column:
    return F.xxhash64(as_text(key))


def _with_word_and_mask(hashed_df: DataFrame) -> DataFrame:
    """Add each hash's ``word`` index and bit ``mask``. Shift amounts use only their low six bits."""
    bits = (
        F.expr(
            f"shiftleft(1L, int(shiftrightunsigned(xxhash64(_hash), {6 * index}) & 63))"
        )
        for index in range(FILTER_NUM_HASHES)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return hashed_df.withColumns({"word": F.pmod("_hash", "word_count"), "mask": mask})

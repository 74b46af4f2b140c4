"""Exact edit-distance join that uses blocking to compare only near-identical strings."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import stage

MAX_EDITS = 2
SEGMENTS = 10
# Buckets with more candidate pairs per string than this are split further.
PAIRS_PER_TEXT = 32

_SEGMENT_PAIRS = [list(pair) for pair in combinations(range(SEGMENTS), MAX_EDITS)]
_SHIFTS = [list(pair) for pair in product((-1, 0, 1), repeat=MAX_EDITS)]


def find_similar_pairs(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find all pairs of strings in the same group with a Levenshtein distance of at most two.

    Both inputs must have ``group_cols`` and a ``text`` column that is unique within each group. The
    result has ``group_cols``, ``left_text``, ``right_text`` and their ``distance`` in code points.
    """
    distance = F.levenshtein("left_text", "right_text", MAX_EDITS)
    scored_df = generate_candidate_pairs(left, right, group_cols).withColumn(
        "distance", distance
    )
    return scored_df.filter(F.col("distance") >= 0).distinct()


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Generate candidates for ``find_similar_pairs``, with possible duplicates but no missed matches.

    Each left string is split into segments. Two edits change at most two segments, and the others
    appear in the right string shifted by at most one position per edit. Each string is therefore
    assigned one bucket per pair of omitted segments, keyed on the remainder. Strings with a long
    common part, such as a prefix, produce an oversized bucket. They differ only in the two omitted
    segments, their *core*, which is bucketed again in the same way until it is two characters long.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts_df = union_all(
        side_df.dropna(subset=[*group_cols, "text"]).select(
            *group_cols,
            "text",
            F.lit(is_left).alias("is_left"),
            F.col("text").alias("core"),
            F.xxhash64(F.lit(0), *group_cols).alias("bucket"),
        )
        for side_df, is_left in ((left, True), (right, False))
    )
    pair_dfs = []
    while not pair_dfs or not texts_df.isEmpty():
        members = stage(
            _filter_shared_buckets(
                _assign_buckets(texts_df.repartition(num_partitions, "bucket", "text"))
            )
        )
        joinable_df = members.filter("NOT crowded").select(
            *group_cols, "bucket", "text", "is_left"
        )
        left_df = (
            joinable_df.filter("is_left")
            .drop("is_left")
            .withColumnRenamed("text", "left_text")
        )
        right_df = joinable_df.filter("NOT is_left").withColumnRenamed(
            "text", "right_text"
        )
        pair_dfs.append(
            left_df.join(right_df, [*group_cols, "bucket"]).drop("bucket", "is_left")
        )
        texts_df = members.filter("crowded").drop("crowded")
    return union_all(pair_dfs)


def _assign_buckets(texts_df: DataFrame) -> DataFrame:
    """For each segment pair, hash the rest of the core into ``bucket`` and keep the pair as ``core``.

    A right string is split at the boundaries of every left core it could have been derived from.
    """
    left_df = texts_df.filter("is_left").withColumns(
        {"shift": F.lit([0, 0]), "length": F.length("core")}
    )
    shifted_df = texts_df.filter("NOT is_left").withColumn(
        "shift", _explode_pairs(_SHIFTS)
    )
    shifted_df = shifted_df.withColumn(
        "length", F.expr("length(core) - shift[0] - shift[1]")
    )
    lengths_df = left_df.select("bucket", "length").distinct()
    right_df = lookup_join(shifted_df, lengths_df, ["bucket", "length"], "left_semi")

    num_segments = F.expr(f"least(greatest(length, {MAX_EDITS}), {SEGMENTS})")
    start1, end1, start2, end2 = (
        F.floor(F.col("length") * (F.get("gaps", gap) + offset) / num_segments).cast(
            "int"
        )
        for gap, offset in product(range(2), repeat=2)
    )
    first_shift = F.expr("shift[0]")
    total_shift = F.expr("shift[0] + shift[1]")
    bounds = [
        F.lit(0),
        start1,
        end1 + first_shift,
        start2 + first_shift,
        end2 + total_shift,
        F.length("core"),
    ]
    parts = [
        F.substr("core", start + 1, end - start)
        for start, end in zip(bounds, bounds[1:])
    ]
    return (
        left_df.unionByName(right_df)
        .withColumn("gaps", _explode_pairs(_SEGMENT_PAIRS))
        .filter(
            (F.get("gaps", 1) < num_segments)
            & (bounds[1] <= bounds[2])
            & (bounds[3] <= bounds[4])
        )
        .select(
            *texts_df.drop("bucket", "core").columns,
            F.xxhash64("bucket", "length", "gaps", *parts[::2]).alias("bucket"),
            F.concat(*parts[1::2]).alias("core"),
        )
    )


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep rows in buckets that contain both sides, and flag oversized buckets as ``crowded``."""
    left_count = F.count_if("is_left")
    right_count = F.count_if(~F.col("is_left"))
    can_split = F.max(F.when(F.col("is_left"), F.length("core"))) > MAX_EDITS
    needs_split = can_split & (
        left_count / (left_count + right_count) * right_count > PAIRS_PER_TEXT
    )
    buckets_df = members.groupBy("bucket").agg(
        needs_split.alias("crowded"), F.least(left_count, right_count).alias("fewer")
    )
    shared_df = stage(buckets_df.filter("fewer > 0").drop("fewer"))
    return lookup_join(members, shared_df, ["bucket"], "inner").distinct()


def _explode_pairs(pairs: list[list[int]]) -> Column:
    return F.explode(F.from_json(F.lit(str(pairs)), "array<array<int>>"))

"""Deduplicate wide rows, such as raw responses, without shuffling the whole dataset."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import column, quoted
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import materialize

MAX_BROADCAST_KEYS = 1_000_000
# Above the broadcast limit, keys are hashed into a bitmap of this many 64-bit words.
BITMAP_WORDS = 1 << 20


def deduplicate_by_key(
    df: DataFrame, key: str, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return one row per ``key``, a short ID whose rows are identical. Null is a valid key.

    Duplicate keys are found eagerly from the key column and file row positions. If they are few
    enough to broadcast, duplicates are filtered during the scan with no shuffle. Otherwise, or if
    row positions are unavailable, only rows whose key may be duplicated are shuffled.
    """
    if df.isStreaming:
        return df.dropDuplicates([key])
    position = _row_position(df)
    duplicate_keys = materialize(
        df.groupBy(column(key).alias(key))
        .agg(
            F.count("*").alias("_copies"),
            F.count_distinct(position).alias("_positions"),
            F.min(position).alias("_kept_position"),
        )
        .filter("_copies > 1")
    )
    key_count, ambiguous_count = duplicate_keys.selectExpr(
        "count(*)", "count_if(_positions < _copies)"
    ).first()
    if not key_count:
        return df
    if key_count <= max_broadcast and not ambiguous_count:
        is_duplicate = position != F.col("_kept_position")
        keep_positions = F.broadcast(
            duplicate_keys.select(quoted(key), "_kept_position")
        )
        return lookup_join(
            df, keep_positions, [key], "left_anti", nulls_match=True, where=is_duplicate
        )

    word_index = F.pmod(F.xxhash64(column(key)), F.lit(BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, hash({quoted(key)}) & 63)")
    bitmap = F.broadcast(
        duplicate_keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
    )
    is_bit_set = (word_index == F.col("_word")) & (
        bit_mask.bitwiseAND(F.col("_bits")) != 0
    )
    deduplicated = df.join(bitmap, is_bit_set, "left_semi").dropDuplicates([key])
    return df.join(bitmap, is_bit_set, "left_anti").unionByName(deduplicated)


def _row_position(df: DataFrame) -> Column:
    """Return a hash of each row's Parquet file path and row index, or 0 for other sources."""
    try:
        metadata = df.metadataColumn("_metadata")
        position = F.xxhash64(metadata["file_path"], metadata["row_index"])
        df.select(position)
    except AnalysisException:
        return F.lit(0)
    return position

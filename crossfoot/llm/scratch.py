"""Materialize intermediate tables in shared storage to truncate lineage and measure their size."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crossfoot.frames import column, with_computed_once
from crossfoot.llm.batches import trim_memory
from crossfoot.llm.native_heap import trim_native_heap
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import resolve_hadoop_path, new_shared_path, size_in_bytes

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 4 << 20
# Size limit of the Bloom filter, in which each key sets four bits of one 64-bit word. The false
# positive rate is 1 in 200 at the default number of keys per word, and 1 in 3 at the maximum.
MAX_SIEVE_WORDS = 1 << 20
_DEFAULT_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 22
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int((_key_hash >> {shift}) & 63))" for shift in (40, 46, 52, 58)
)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Trimming memory costs a few milliseconds, so it is only worthwhile after a step this long.
_TRIM_AFTER_SECONDS = 1
_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


@dataclass(frozen=True)
class StoredTable:
    """A table materialized by ``store``, with the metrics observed during the write."""

    frame: DataFrame
    rows: int
    figures: Mapping[str, Any]
    _path: str

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast row and size limits."""
        return (
            self.rows <= MAX_BROADCAST_ROWS
            and size_in_bytes(self.frame.sparkSession, self._path)
            <= MAX_BROADCAST_BYTES
        )

    @property
    def side(self) -> DataFrame:
        """The DataFrame to use in a join, with a broadcast hint if the table is small."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def joined_to(
        self,
        rows: DataFrame,
        on: Sequence[str] | Mapping[str, Column],
        how: str = "left",
    ) -> DataFrame:
        """Join wide rows, such as full texts, to this table via ``lookup_join``, minimizing shuffle.

        A small table is broadcast. For a larger one, a Bloom filter of bounded size is broadcast
        and only the rows that pass it are shuffled. If there are too many keys for the filter, all
        rows are shuffled. Every strategy gives the same result. ``rows`` may be scanned twice.
        """
        if self.is_small or self.rows >= MAX_SIEVE_WORDS * _MAX_KEYS_PER_WORD:
            return lookup_join(rows, self.side, on, how)
        candidate_df, unmatched_df = self.sift(rows, on)
        joined_df = lookup_join(candidate_df, self.frame, on, how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def sift(
        self, rows: DataFrame, on: Sequence[str] | Mapping[str, Column]
    ) -> tuple[DataFrame, DataFrame]:
        """Bloom-filter rows into possible matches and definite misses without shuffling them."""
        n_words = min(self.rows // _DEFAULT_KEYS_PER_WORD + 1, MAX_SIEVE_WORDS)
        word_idx = F.expr(f"pmod(_key_hash, {n_words})")
        mask = F.expr(_BLOOM_MASK_SQL)
        bloom_filter = store(
            self.frame.select(F.xxhash64(*map(column, on)).alias("_key_hash"))
            .groupBy(word_idx.alias("_sieve_word"))
            .agg(F.bit_or(mask).alias("_sieve_bits"))
        ).frame
        probe_cols = on if isinstance(on, Mapping) else {name: name for name in on}
        join_keys = (
            column(probe_cols[name]).try_cast(self.frame.schema[name].dataType)
            for name in on
        )
        hashed_df = with_computed_once(rows, "_key_hash", F.xxhash64(*join_keys))
        might_contain = (word_idx == F.col("_sieve_word")) & (
            mask.bitwiseAND(F.col("_sieve_bits")) == mask
        )

        def apply_filter(how: str) -> DataFrame:
            return hashed_df.join(F.broadcast(bloom_filter), might_contain, how).drop(
                "_key_hash"
            )

        return apply_filter("left_semi"), apply_filter("left_anti")

    def discard(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        file_system, hadoop_path = resolve_hadoop_path(
            self.frame.sparkSession, self._path
        )
        file_system.delete(hadoop_path, True)


def store(df: DataFrame, **metrics: Column) -> StoredTable:
    """Write a DataFrame to a new shared directory, observing aggregate ``metrics`` during the write.

    Its shuffle files are released immediately, and the directory is deleted when Spark exits.
    """
    spark = df.sparkSession
    path = new_shared_path(spark, "scratch")
    observation = Observation()
    metric_cols = [value.alias(name) for name, value in metrics.items()]
    start_time = time.monotonic()
    with _shuffle_cleanup_enabled(spark):
        df.observe(observation, F.count("*").alias("rows"), *metric_cols).write.parquet(
            path
        )
    if time.monotonic() - start_time > _TRIM_AFTER_SECONDS:
        trim_native_heap(spark)
        trim_memory()
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    observed = observation.get
    table = StoredTable(
        spark.read.schema(df.schema).parquet(path), observed["rows"], observed, path
    )
    _register_cleanup(table.discard)
    return table


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size to the Python tasks."""
    broadcast_var = spark.sparkContext.broadcast(value)
    _register_cleanup(broadcast_var.destroy)
    return broadcast_var


def store_with_cleanup(
    build_df: Callable[[], DataFrame], **metrics: Column
) -> StoredTable:
    """``store`` the result of ``build_df``, then free the tables and broadcasts it created."""
    with ExitStack() as cleanup:
        cleanup.callback(trim_memory)
        token = _cleanup.set(cleanup)
        try:
            df = build_df()
        finally:
            _cleanup.reset(token)
        return store(df, **metrics)


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null key and keep the greatest row for each key.

    Rows are compared by their non-key columns, in order. For unique keys, only the key is shuffled.
    """
    valid_df = df.filter(column(key).isNotNull())
    duplicate_keys = store(
        valid_df.groupBy(key).count().filter("count > 1").select(key)
    )
    if not duplicate_keys.rows:
        return valid_df
    value_struct = F.struct(*(column(name) for name in df.columns if name != key))
    deduped_df = (
        duplicate_keys.joined_to(valid_df, [key], "left_semi")
        .groupBy(key)
        .agg(F.max(value_struct).alias("others"))
        .select(key, "others.*")
    )
    return duplicate_keys.joined_to(valid_df, [key], "left_anti").unionByName(
        deduped_df
    )


def _register_cleanup(callback: Callable[[], None]) -> None:
    if cleanup := _cleanup.get():
        cleanup.callback(callback)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_value)

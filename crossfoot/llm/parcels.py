"""Shuffle small integer records as compressed blocks, one per input batch and shard.

When a corpus yields a record for every word or two, one Spark row per record would take several
times the corpus size on disk. Sorted and compressed in blocks, each record takes a few bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from crossfoot.llm.batches import Batches, map_batches, mix, run_bounds

SCHEMA = "shard long, kind long, width long, records long, content binary"
# Maximum number of blocks per input batch. More would make them too small to compress well.
MAX_FAN_OUT = 1_024
RECORDS_PER_BATCH = 200_000


@dataclass(frozen=True)
class ShardRouter:
    """Hash-partitions records into ``shards`` shards by their first column.

    Very large shard counts need two shuffles. The first sends each record to some shard in its
    target's group of ``district`` shards, where it is merged with other tasks' blocks and rerouted.
    """

    partitions: int
    shards: int
    district: int = 1

    @classmethod
    def sized(cls, spark: SparkSession, size: int, shard_size: int) -> ShardRouter:
        """Create a router whose expected shard size is at most ``shard_size``.

        Every partition gets the same number of shards.
        """
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        shards = partitions * (size // (partitions * shard_size) + 1)
        return cls.with_shards(spark, shards)

    @classmethod
    def with_shards(cls, spark: SparkSession, shards: int) -> ShardRouter:
        """Create a router with an exact shard count. Excess shards produce many small blocks."""
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(min(partitions, shards), shards, (shards - 1) // MAX_FAN_OUT + 1)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the target shard for each key (a record's first column)."""
        hashes, shards = mix(keys), np.uint64(self.shards)
        # numpy divides by a scalar several times faster than it takes the remainder.
        return hashes - hashes // shards * shards

    def wrap(self, kind: int, *columns: np.ndarray) -> pa.RecordBatch:
        """Serialize records into blocks. Input sorted by its first column compresses best."""
        shard_ids = self.shard_of(columns[0])
        if self.district > 1:
            shard_ids += (
                TaskContext.get().partitionId() % self.district
                - shard_ids % self.district
            )
        order = np.argsort(
            shard_ids.astype(np.min_scalar_type(2 * self.shards)), kind="stable"
        )
        bounds = run_bounds(shard_ids[order])
        codec, payloads = pa.Codec("zstd", 1), []
        for start, end in pairwise(bounds):
            table = np.array([values[order[start:end]] for values in columns], "<i8")
            table[0, 1:] = np.diff(table[0])
            byte_planes = (
                table.view(np.uint8).reshape(len(columns), -1, 8).swapaxes(1, 2)
            )
            payloads.append(codec.compress(byte_planes.copy().ravel(), asbytes=True))
        return pa.record_batch(
            {
                "shard": shard_ids[order[bounds[:-1]]].astype(np.int64),
                "kind": np.full(len(payloads), kind),
                "width": np.full(len(payloads), len(columns)),
                "records": np.diff(bounds),
                "content": pa.array(payloads, pa.binary()),
            }
        )

    def deliver(self, blocks: DataFrame) -> DataFrame:
        """Repartition blocks by shard and sort each partition by shard, then kind."""
        shuffled = blocks.repartitionById(self.partitions, blocks["shard"].cast("int"))
        shuffled = shuffled.sortWithinPartitions("shard", "kind")
        if self.district == 1:
            return shuffled
        router = replace(self, district=1)
        return router.deliver(
            map_batches(shuffled, _forward_to_shards, SCHEMA, post=router)
        )


def group_by_shard(batches: Batches) -> Iterator[Iterator[tuple[int, np.ndarray]]]:
    """Group a shuffled partition's blocks by shard, decoding each to (kind, columnar table)."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, blocks in groupby(rows, itemgetter("shard")):
        yield ((block["kind"], _deserialize_records(block)) for block in blocks)


def rebatch_sorted(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Rebatch tables to about ``RECORDS_PER_BATCH`` records, each sorted by its first column."""
    return map(_sort_by_key, rebatch(tables, RECORDS_PER_BATCH))


def rebatch(tables: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate small tables into batches of about ``size`` records, preserving order."""

    def flush(parts: list[np.ndarray]) -> np.ndarray:
        records = np.concatenate(parts, axis=1)
        parts.clear()
        return records

    buffer, count = [], 0
    for table in tables:
        buffer.append(table)
        count += table.shape[1]
        if count >= size:
            count = 0
            yield flush(buffer)
    if buffer:
        yield flush(buffer)


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records[0]), axis=1)


def _forward_to_shards(batches: Batches, post: ShardRouter) -> Iterator[pa.RecordBatch]:
    for shard in group_by_shard(batches):
        for kind, blocks in groupby(shard, itemgetter(0)):
            for records in rebatch_sorted(table for _, table in blocks):
                yield post.wrap(kind, *records)


def _deserialize_records(block: dict) -> np.ndarray:
    width = block["width"]
    num_records = block["records"]
    byte_planes = pa.decompress(block["content"], 8 * width * num_records, "zstd")
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(width, 8, num_records)
    table = np.zeros((width, num_records), "<i8")
    # Copy one byte plane at a time, since numpy would transpose in loops of only eight bytes.
    for column, byte_index in np.argwhere(byte_planes.max(axis=2)).tolist():
        table[column].view(np.uint8)[byte_index::8] = byte_planes[column, byte_index]
    np.cumsum(table[0], out=table[0])
    return table

"""Exact substring deduplication by suffix sorting, keeping each passage's first occurrence.

A suffix array is many times the size of its corpus, so it is built one bucket at a time, and only
for suffixes that could match:

1. Suffixes are bucketed by their *anchor*, a q-gram from their first ``length`` bytes. Adjacent
   suffixes usually share an anchor, so a run of about 35 is shuffled as one small record.
2. A run that is alone in its bucket has no duplicates. Only the other runs' bytes are shuffled.
3. Each task sorts its buckets' suffixes by bucket-pointer refinement. Among suffixes with the same
   first ``length`` bytes, all but the earliest are duplicates.
4. A skewed bucket is salted and sorted in sub-buckets, which removes most duplicates. The first
   occurrences in each sub-bucket are re-anchored on a longer q-gram, so that the remaining
   duplicates are colocated in a smaller bucket.

Hashes are used only for partitioning. Duplicates are always identified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import union_all
from crossfoot.llm import parcels
from crossfoot.llm.batches import (
    Batches,
    columns_to_numpy,
    split_batches,
    coalesce_batches,
    flatten_binary,
    map_batches,
    run_bounds,
    rebatch_by_key,
)
from crossfoot.llm.expressions import merge_spans, substrings_outside_spans, encode_utf8
from crossfoot.llm.parcels import ShardRouter
from crossfoot.llm.scratch import StoredTable, deduplicate_by_id, store
from crossfoot.llm.suffixes import find_anchored_runs, find_duplicate_windows
from crossfoot.operators.joins import lookup_join

# Bytes of input text per shard when counting anchors.
SHARD_BYTES = 32 << 20
# Buckets larger than this are considered skewed and are sorted in sub-buckets of about this size.
SKEWED_BUCKET_BYTES = 1 << 20
# Maximum number of buckets to salt. Any other bucket holds under a millionth of all runs.
MAX_SKEWED_BUCKETS = 1_000_000
_ANCHOR_BLOCK_BYTES = 16 << 20
_SORT_BLOCK_BYTES = 1 << 20
# A null piece marks a span that is already known to be a duplicate.
_PIECE_SCHEMA = "bucket long, doc_id long, start long, size long, piece binary"
_PIECE_ARROW_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("bucket", "doc_id", "start", "size")}
    | {"piece": pa.binary()}
)


def remove_repeats(
    documents: DataFrame, length: int = 100, crowded_bytes: int = SKEWED_BUCKET_BYTES
) -> DataFrame:
    """Remove duplicate passages of at least ``length`` bytes from each document.

    Returns ``doc_id``, ``n_bytes``, ``spans``, ``kept_bytes`` and ``kept_text`` per document.

    A byte of UTF-8 text is removed if it lies in a ``length``-byte window that also starts earlier,
    either in a document with a smaller id or at a lower offset in the same one. Occurrences may
    overlap but never cross documents, and all are matched against the original input. ``spans``
    holds the maximal removed ranges. ``kept_text`` has U+FFFD where a removal split a character.

    Null text is treated as empty, and long texts are not truncated. Rows with a null ``doc_id``
    are dropped, and duplicate ids keep only their greatest text. Other columns are ignored. Empty
    input produces empty output.
    """
    if not 0 < length <= 1 << 20:
        raise ValueError("length must be from 1 byte to 1 MiB")
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("long"), encode_utf8("text"))
    )
    runs = store(_runs_in_shared_buckets(texts, length)).frame
    repeats = (
        union_all(_repeated_spans(texts, runs, length, crowded_bytes))
        .withColumn("end", F.col("start") + F.col("size"))
        .groupBy("doc_id")
        .agg(
            merge_spans(F.sort_array(F.collect_list(F.struct("start", "end")))).alias(
                "spans"
            )
        )
    )
    spans = F.coalesce("spans", F.array())
    deduped_text = F.array_join(
        substrings_outside_spans(F.col("text"), spans).cast("array<string>"), ""
    )
    return texts.join(repeats, "doc_id", "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        deduped_text.cast("binary").alias("kept_bytes"),
        F.make_valid_utf8(deduped_text).alias("kept_text"),
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort partitions so task retries see the same blocks, which determine duplicate routing."""
    return texts.sortWithinPartitions("doc_id")


def _runs_in_shared_buckets(texts: DataFrame, length: int) -> DataFrame:
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    router = ShardRouter.sized(texts.sparkSession, total_bytes, SHARD_BYTES)
    sorted_texts = _sort_deterministically(texts)
    anchored = map_batches(
        sorted_texts, _partition_by_anchor, parcels.SCHEMA, length=length, post=router
    )
    schema = "bucket long, doc_id long, start long, size long, bucket_bytes long"
    return map_batches(router.deliver(anchored), _filter_shared_buckets, schema)


def _partition_by_anchor(
    batches: Batches, length: int, post: ShardRouter
) -> Iterator[pa.RecordBatch]:
    """Route one run per block and anchor to the anchor's shard, with the group's total weight.

    The group's other runs are already known to share a bucket, so they get zero weight and are
    salted to spread them across shards.
    """
    for block in split_batches(
        coalesce_batches(batches, _ANCHOR_BLOCK_BYTES), _ANCHOR_BLOCK_BYTES
    ):
        runs = find_anchored_runs(*flatten_binary(block["text"]), length)
        order = np.argsort(runs.anchor)
        text_idx, start, size, anchor, occurs_twice = (field[order] for field in runs)
        ids = block["doc_id"].to_numpy()[text_idx]
        group_starts = run_bounds(anchor)[:-1]
        weight = np.zeros_like(size)
        weight[group_starts] = np.add.reduceat(size + occurs_twice, group_starts)
        yield post.wrap(0, anchor ^ _salt(ids, start, weight), ids, start, size, weight)


def _salt(ids: np.ndarray, starts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.where(weights > 0, 0, ids + starts)


def _filter_shared_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    for shard in parcels.group_by_shard(batches):
        records = np.concatenate([table for _, table in shard], axis=1)
        salted_keys, ids, start, size, weight = records.take(
            np.argsort(records[0]), axis=1
        )
        bounds = run_bounds(salted_keys)
        bucket_bytes = np.repeat(np.add.reduceat(weight, bounds[:-1]), np.diff(bounds))
        runs = pa.record_batch(
            [salted_keys ^ _salt(ids, start, weight), ids, start, size, bucket_bytes],
            ["bucket", "doc_id", "start", "size", "bucket_bytes"],
        )
        yield runs.filter((bucket_bytes > size) | (weight == 0))


def _repeated_spans(
    texts: DataFrame, runs: DataFrame, length: int, crowded_bytes: int
) -> Iterator[DataFrame]:
    """Sort each bucket of runs and yield DataFrames of duplicate spans.

    Skewed buckets are re-sorted with progressively longer anchors, up to a full window. This takes
    several passes, so only the texts with runs in those buckets are shuffled for it.
    """

    def group_runs_by_document(how: str) -> DataFrame:
        selected_runs = lookup_join(
            runs, F.broadcast(skewed_buckets.frame), ["bucket"], how
        )
        run_list = F.collect_list(F.struct("start", "size", "bucket"))
        return selected_runs.groupBy("doc_id").agg(run_list.alias("runs"))

    def split_into_pieces(texts_with_runs: DataFrame) -> DataFrame:
        return map_batches(
            _sort_deterministically(texts_with_runs), _extract_pieces, _PIECE_SCHEMA
        )

    def find_repeats_by_bucket(df: DataFrame, gram_length: int | None) -> DataFrame:
        partitioned = df.repartition("bucket").sortWithinPartitions("bucket")
        return map_batches(
            partitioned,
            _find_repeats,
            _PIECE_SCHEMA,
            length=length,
            next_gram=gram_length,
        )

    skewed_buckets = _find_skewed_buckets(
        runs.select("bucket", "bucket_bytes"), crowded_bytes
    )
    yield find_repeats_by_bucket(
        split_into_pieces(texts.join(group_runs_by_document("left_anti"), "doc_id")),
        None,
    )
    if not skewed_buckets.rows:
        return
    pieces = split_into_pieces(
        store(group_runs_by_document("left_semi")).joined_to(texts, ["doc_id"], "inner")
    )
    for next_gram in (length - length // 6, length):
        salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))
        salted_cols = {"bucket": F.nvl2("parts", F.xxhash64("bucket", salt), "bucket")}
        salted_pieces = lookup_join(
            pieces, F.broadcast(skewed_buckets.frame), ["bucket"]
        ).withColumns(salted_cols)
        pass_results = store(find_repeats_by_bucket(salted_pieces, next_gram)).frame
        yield pass_results.filter("piece IS NULL")
        pieces = pass_results.filter("piece IS NOT NULL")
        bucket_sizes = pieces.groupBy("bucket").agg(F.sum("size").alias("bucket_bytes"))
        skewed_buckets = _find_skewed_buckets(bucket_sizes, crowded_bytes)
        if not skewed_buckets.rows:
            break
    yield find_repeats_by_bucket(pieces, None)


def _find_skewed_buckets(bucket_sizes: DataFrame, crowded_bytes: int) -> StoredTable:
    skewed_buckets = bucket_sizes.filter(
        F.col("bucket_bytes") > crowded_bytes
    ).distinct()
    largest = skewed_buckets.orderBy(F.desc("bucket_bytes"), "bucket").limit(
        MAX_SKEWED_BUCKETS
    )
    return store(
        largest.selectExpr("bucket", f"bucket_bytes div {crowded_bytes} + 1 AS parts")
    )


def _extract_pieces(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Extract each run's bytes. Duplicates within a block become spans in arbitrary buckets."""
    for block in split_batches(batches, _SORT_BLOCK_BYTES):
        rows, seen = [], set()
        for doc_id, text, runs in _in_corpus_order(block):
            spans = []
            for start, size, bucket in runs:
                piece = text[start : start + size]
                if piece not in seen:
                    rows.append((bucket, doc_id, start, size, piece))
                    seen.add(piece)
                elif spans and start <= spans[-1][1]:
                    spans[-1][1] = start + size
                else:
                    spans.append([start, start + size])
            rows += [
                (hash((doc_id, offset)), doc_id, offset, end - offset, None)
                for offset, end in spans
            ]
        yield pa.record_batch(list(zip(*rows)), _PIECE_ARROW_SCHEMA)


def _in_corpus_order(
    block: pa.RecordBatch,
) -> Iterator[tuple[int, bytes, Iterable[tuple]]]:
    for doc_id, text, runs in zip(*block.columns):
        fields = (field.to_numpy().tolist() for field in runs.values.flatten())
        yield doc_id.as_py(), text.as_py(), sorted(zip(*fields))


def _find_repeats(batches: Batches, length: int, next_gram: int | None) -> Batches:
    """Yield the duplicate spans in each bucket, plus unresolved pieces from salted sub-buckets.

    Only the first occurrence of identical pieces needs to be suffix-sorted.
    """
    for batch in rebatch_by_key(
        split_batches(batches, _SORT_BLOCK_BYTES, "piece"), "bucket"
    ):
        batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        codes = pc.dictionary_encode(batch["piece"]).indices.fill_null(-1).to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        yield _span_batch(
            *columns_to_numpy(batch.filter(~is_first), "doc_id", "start", "size")
        )

        batch = batch.filter(is_first)
        (ids, starts), (data, bounds) = columns_to_numpy(
            batch, "doc_id", "start"
        ), flatten_binary(batch["piece"])
        windows = find_duplicate_windows(data, bounds, length)
        piece_idx = np.searchsorted(bounds, windows, side="right") - 1
        span_bounds = run_bounds(windows - np.arange(len(windows)) + piece_idx)
        span_starts = windows[span_bounds[:-1]]
        piece_idx = piece_idx[span_bounds[:-1]]
        doc_offsets = starts[piece_idx] + span_starts - bounds[piece_idx]
        yield _span_batch(
            ids[piece_idx], doc_offsets, np.diff(span_bounds) + length - 1
        )
        if next_gram:
            yield _reanchor_unresolved_runs(batch, bounds, windows, length, next_gram)


def _reanchor_unresolved_runs(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    dup_windows: np.ndarray,
    length: int,
    gram_length: int,
) -> pa.RecordBatch:
    """Re-anchor pieces from salted buckets, dropping runs whose windows are all duplicates."""
    salted_idx = np.flatnonzero(batch["parts"].is_valid())
    data, salted_bounds = flatten_binary(batch["piece"].take(salted_idx))
    runs = find_anchored_runs(data, salted_bounds, length, gram_length)
    run_starts = bounds[salted_idx[runs.text]] + runs.start
    n_windows = runs.size - length + 1
    n_duplicates = np.searchsorted(
        dup_windows, run_starts + n_windows
    ) - np.searchsorted(dup_windows, run_starts)
    is_unresolved = n_duplicates < n_windows
    piece_idx, start, size, anchor, _ = (field[is_unresolved] for field in runs)
    ids, starts = columns_to_numpy(batch.take(salted_idx[piece_idx]), "doc_id", "start")
    byte_ranges = zip((salted_bounds[piece_idx] + start).tolist(), size.tolist())
    pieces = [data[offset : offset + n_bytes] for offset, n_bytes in byte_ranges]
    return pa.record_batch(
        [anchor, ids, starts + start, size, pieces], _PIECE_ARROW_SCHEMA
    )


def _span_batch(
    ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [0 * ids, ids, starts, sizes, pa.nulls(len(ids), pa.binary())],
        _PIECE_ARROW_SCHEMA,
    )

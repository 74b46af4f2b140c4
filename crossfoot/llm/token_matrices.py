"""Pack token ids into training sequences using best-fit decreasing (Ding et al., 2024).

Each task tokenizes its documents and packs them one shard at a time. Only the underfilled sequences
are shuffled and repacked together, so the result is largely independent of how the input is
partitioned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.batches import Batches, binary_rows, map_batches, lengths_to_offsets
from crossfoot.llm.scratch import store
from crossfoot.llm.tokens import TokenizationConfig, cut_pieces, tokenizer_input
from crossfoot.storage import save_table

SHARD_TOKENS = 8 << 20
# A sequence is underfilled if more than this fraction of it is padding.
MAX_PADDING_RATIO = 0.005
_TOKENS_PER_BATCH = 1 << 20
_SCHEMA = """
    sequence_id long, n_tokens int, id_bytes int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>
"""


def write_token_matrices(
    documents: DataFrame,
    path: str,
    tokenization: TokenizationConfig,
    pad_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack all documents into sequences, write them as Parquet and return the table read back.

    Each row is one sequence. ``input_ids`` and ``position_ids`` are rows of two matrices: each
    holds ``sequence_length`` little-endian unsigned integers of ``id_bytes`` bytes, padded after
    ``n_tokens`` with ``pad_id`` and 0 respectively. Positions reset at every segment, and
    ``cu_seqlens`` holds the cumulative segment lengths, starting at 0. ``doc_ids`` and
    ``doc_starts`` record each segment's source, so documents longer than a sequence can be
    reconstructed. Packing runs on shards of about ``shard_tokens`` tokens.

    Null or empty text produces only the end-of-document id. Every row is treated as a document,
    even if its ``doc_id`` is null or duplicated. Pieces of equal length keep their relative order.
    Other columns are ignored, and empty input produces an empty table.
    """
    max_id = max(tokenization.largest_id, pad_id, tokenization.sequence_length - 1)
    padding = np.array(pad_id, "<u2" if max_id < 1 << 16 else "<u4")
    pack_kwargs = {
        "tokenization": tokenization,
        "padding": padding,
        "shard_tokens": shard_tokens,
    }
    is_underfilled = F.col("n_tokens") < tokenization.sequence_length * (
        1 - MAX_PADDING_RATIO
    )
    packed = store(
        map_batches(tokenizer_input(documents), _pack_texts, _SCHEMA, **pack_kwargs)
    )

    underfilled = packed.frame.filter(is_underfilled)
    key_cols = ("doc_id", "start", "sequence_id", "offset")
    num_shards = (
        underfilled.agg(F.zeroifnull(F.sum("n_tokens"))).first()[0] // shard_tokens + 1
    )
    pieces = (
        unpack_sequences(underfilled)
        .repartition(num_shards, *key_cols)
        .sortWithinPartitions(*key_cols)
    )
    pieces = pieces.withColumn("length", F.expr(f"length(ids) div {padding.itemsize}"))
    repacked = map_batches(pieces, _repack_pieces, _SCHEMA, **pack_kwargs)
    written = save_table(
        packed.frame.filter(~is_underfilled).unionByName(repacked), path
    )
    packed.discard()
    return written


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per segment.

    Returns ``doc_id``, ``start``, ``sequence_id``, ``offset`` and ``ids``.
    """
    exploded = sequences.select("*", F.posexplode("doc_ids").alias("segment", "doc_id"))
    return exploded.selectExpr(
        "doc_id",
        "doc_starts[segment] AS start",
        "sequence_id",
        "cu_seqlens[segment] AS offset",
        """substring(
            input_ids,
            cu_seqlens[segment] * id_bytes + 1,
            (cu_seqlens[segment + 1] - cu_seqlens[segment]) * id_bytes
        ) AS ids""",
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items, longest first, into the fullest bin they fit; return item indices per bin."""
    bins: list[list[int]] = []
    open_bins = _CapacityTree(capacity)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        remaining, bin_idx = open_bins.take(lengths[item]) or (capacity, len(bins))
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(item)
        open_bins.put(remaining - lengths[item], bin_idx)
    return bins


class _CapacityTree:
    """Segment tree of open bins by remaining capacity. Each node holds the maximum in its range."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def put(self, remaining: int, bin_idx: int) -> None:
        self.bins[remaining].append(bin_idx)
        self._refresh(remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin; return its remaining capacity and index, or None if no bin fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        remaining = node - self.leaves
        bin_idx = self.bins[remaining].pop()
        self._refresh(remaining)
        return remaining, bin_idx

    def _refresh(self, remaining: int) -> None:
        node = self.leaves + remaining
        value = remaining if self.bins[remaining] else 0
        while node and self.largest[node] != value:
            self.largest[node] = value
            node, value = node // 2, max(value, self.largest[node ^ 1])


def _pack_texts(
    batches: Batches, tokenization: TokenizationConfig, **how: object
) -> Batches:
    return _pack(
        cut_pieces(batches, tokenization), np.dtype("<u4"), 0, tokenization, **how
    )


def _repack_pieces(pieces: Batches, padding: np.ndarray, **how: object) -> Batches:
    return _pack(pieces, padding.dtype, 1 << 31, padding=padding, **how)


def _pack(
    batches: Batches,
    token_dtype: np.dtype,
    first_id: int,
    tokenization: TokenizationConfig,
    padding: np.ndarray,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    seq_len = tokenization.sequence_length
    next_id = TaskContext.get().partitionId() << 32 | first_id
    rows_per_batch = _TOKENS_PER_BATCH // seq_len + 1
    for pieces in _batch_into_shards(batches, shard_tokens):
        bins = best_fit_decreasing(pieces["length"].to_pylist(), seq_len)
        for start in range(0, len(bins), rows_per_batch):
            batch_bins = bins[start : start + rows_per_batch]
            yield _build_matrix_batch(
                pieces, token_dtype, batch_bins, next_id + start, seq_len, padding
            )
        next_id += len(bins)


def _batch_into_shards(pieces: Batches, shard_tokens: int) -> Iterator[pa.Table]:
    buffer, num_tokens = [], 0
    for batch in pieces:
        buffer.append(batch)
        num_tokens += batch["length"].sum().as_py()
        if num_tokens >= shard_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, num_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_matrix_batch(
    pieces: pa.Table,
    token_dtype: np.dtype,
    bins: list[list[int]],
    first_id: int,
    seq_len: int,
    padding: np.ndarray,
) -> pa.RecordBatch:
    input_ids = np.full((len(bins), seq_len), padding)
    position_ids = np.zeros_like(input_ids)
    position_range = np.arange(seq_len)
    tokens = pieces["ids"]
    cu_seqlens = []
    for row, piece_indices in enumerate(bins):
        ends = [0]
        for piece_idx in piece_indices:
            segment = np.frombuffer(tokens[piece_idx].as_buffer(), token_dtype)
            ends.append(ends[-1] + len(segment))
            input_ids[row, ends[-2] : ends[-1]] = segment
            position_ids[row, ends[-2] : ends[-1]] = position_range[: len(segment)]
        cu_seqlens.append(ends)
    list_offsets = pa.array(
        lengths_to_offsets(np.array([len(piece_indices) for piece_indices in bins])),
        pa.int32(),
    )

    def build_list_column(name: str) -> pa.Array:
        values = pieces[name].take(np.concatenate(bins)).combine_chunks()
        return pa.ListArray.from_arrays(list_offsets, values)

    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(bins)),
            "n_tokens": pa.array([ends[-1] for ends in cu_seqlens], pa.int32()),
            "id_bytes": np.full(len(bins), input_ids.itemsize, np.int32),
            "input_ids": binary_rows(input_ids),
            "position_ids": binary_rows(position_ids),
            "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
            "doc_ids": build_list_column("doc_id"),
            "doc_starts": build_list_column("start"),
        }
    )

"""Shared utilities for Arrow tasks: batch sizing, and tokenization and hashing with NumPy."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from crossfoot.session import ship_package

Batches = Iterable[pa.RecordBatch]

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_cache_clearers: list[Callable[[], None]] = []


def map_batches(
    df: DataFrame, task: Callable[..., Batches], schema: str, **arguments: object
) -> DataFrame:
    """Run ``task(batches, **arguments)`` on every partition."""
    ship_package(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(partial(_run_task, task, arguments), schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` unless the session already has a limit configured.

    By default, a batch of full documents takes tens of megabytes. Each task holds two copies
    off-heap in the JVM and one in Python, and the allocators retain that memory in later stages.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def step_cache(load: Callable) -> Callable:
    """Cache a function's latest result until the worker runs a different task function."""
    cached = lru_cache(maxsize=1)(load)
    _cache_clearers.append(cached.cache_clear)
    return cached


def trim_memory() -> None:
    """Release freed memory to the OS so allocators do not retain peak usage in later stages."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _run_task(
    task: Callable[..., Batches], arguments: dict, batches: Batches
) -> Batches:
    _switch_task(task)
    if TaskContext.get():
        _freeze_modules(len(sys.modules))
    yield from task(batches, **arguments)
    trim_memory()


@lru_cache(maxsize=1)
def _switch_task(task: Callable[..., Batches]) -> None:
    """Clear step caches and release memory. Runs only when the worker's task function changes."""
    for clear_cache in _cache_clearers:
        clear_cache()
    trim_memory()


@lru_cache(maxsize=1)
def _freeze_modules(count: int) -> None:
    """Exclude imported modules from garbage collection. Runs only when the module count changes.

    Workers run GC after every task, and traversing the modules takes longer than a short task.
    """
    gc.unfreeze()
    gc.collect()
    gc.freeze()


def split_batches(
    batches: Batches, target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(lengths_to_offsets(lengths)[:-1] // target_bytes)
        ):
            yield batch.slice(start, end - start)


def coalesce_batches(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size is at most ``max_bytes``."""
    pending, pending_bytes = [], 0
    for batch in batches:
        if pending and pending_bytes + batch.nbytes > max_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
        pending.append(batch)
        pending_bytes += batch.nbytes
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer key so that no key spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        split_index = np.searchsorted(keys, keys[-1])
        if split_index or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, split_index)])
            pending = []
        pending.append(batch.slice(split_index))
    if pending:
        yield pa.concat_batches(pending)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns of a batch as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten_binary(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return concatenated bytes and offsets. Appends eight spaces for ``sliding_uint64_view``."""
    large_values = values.cast(pa.large_binary())
    _, offsets_buffer, data = large_values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(large_values) + 1, large_values.offset * 8
    )
    return (
        b"".join([memoryview(data)[offsets[0] : offsets[-1]], b" " * 8]),
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array of the slices ``data[offsets[i]:offsets[i + 1]]``."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def binary_rows(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with one value per row."""
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sliding_uint64_view(data: bytes | np.ndarray) -> np.ndarray:
    """Return a view of every eight-byte sliding window as a little-endian uint64."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def build_translation_table(separators: bytes, *, lower: bool) -> bytes:
    """Build a translation table that maps separators to spaces and optionally lowercases ASCII."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts tokenized into words. Text ``i`` covers word indices ``[bounds[i], bounds[i + 1])``.

    ``starts`` and ``ends`` are word offsets into ``data``; ``origins`` are text start offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Tokenize non-null binary texts using a table from ``build_translation_table``."""
        space = pa.scalar(b" ", texts.type)
        empty = pa.scalar(b"", texts.type)
        raw, text_offsets = flatten_binary(
            pc.binary_join_element_wise(space, texts, empty)
        )
        data = np.frombuffer(raw.translate(translation_table), np.uint8)
        boundaries = run_bounds(data == SPACE)[1:-1]
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
            text_offsets[:-1] + 1,
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, boundaries).take(np.arange(len(self.starts)) * 2)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            blocks = (
                view[positions] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            ) * HASH_MULTIPLIER
            return mix(blocks + remaining_bytes.view(np.uint64))

        word_hashes = hash_blocks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_word_indices] - 1) // 8
        block_offsets = 8 * concat_ranges(
            np.ones_like(tail_block_counts), tail_block_counts
        )
        word_indices = np.repeat(long_word_indices, tail_block_counts)
        tail_hashes = hash_blocks(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        word_hashes[long_word_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_block_counts)[:-1]
        )
        return word_hashes

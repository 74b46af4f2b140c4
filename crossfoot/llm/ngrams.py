"""Extract open-vocabulary n-grams from text and partition them into cells for counting.

N-grams are stored as matrices with one row per token position and one column per n-gram. The last
token is the *word*, and the one before it is the *pivot*. An n-gram shares its pivot with all its
suffixes and all continuations of its contexts, so its probabilities can be computed within the cell
that holds that pivot's counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossfoot.llm.batches import (
    WHITE_SPACE,
    TokenizedTexts,
    mix,
    lengths_to_offsets,
    concat_ranges,
    build_translation_table,
)
from crossfoot.llm.key_index import KeyIndex, first_occurrence_indices

# ``ANY`` pads the unused positions of a lower-order n-gram or a context.
ANY, BEGIN, END, FIRST_WORD = range(4)
# Arrays of this length stay in the CPU cache between operations.
NGRAMS_PER_SLICE = 32_000
_WORD_TABLE = build_translation_table(WHITE_SPACE, lower=False)
_ID_BITS = 32


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a negative 64-bit hash for each word and the word count of each text.

    Words are split on ASCII whitespace, preserving case and punctuation.
    """
    words = TokenizedTexts.of(texts, _WORD_TABLE)
    return words.hashes().view(np.int64) | np.int64(-1 << 63), words.counts


@dataclass(frozen=True)
class Lexicon:
    """Maps words to tokens and n-grams to cells. Bounded in size, but handles unknown words.

    The ``common`` words, most frequent first, get small ids that compress well. Any other word is
    *rare* and uses its hash as its token. A pivot that is too frequent for one cell is spread over
    a square grid of cells, ``lanes`` wide: the preceding token selects the row, and the word
    selects the column.
    """

    common: KeyIndex
    lanes: np.ndarray

    def tokens(self, texts: pa.Array, order: int) -> np.ndarray:
        """Tokenize texts into one flat array, adding ``BEGIN`` padding and an ``END`` to each."""
        hashes, counts = hash_words(texts)
        ids = self.common.find(hashes)
        offsets = lengths_to_offsets(counts + order)
        tokens = np.full(offsets[-1], BEGIN, np.int64)
        tokens[concat_ranges(offsets[:-1] + order - 1, counts)] = np.where(
            ids < 0, hashes, ids + FIRST_WORD
        )
        tokens[offsets[1:] - 1] = END
        return tokens

    def lanes_of(self, pivots: np.ndarray) -> np.ndarray:
        """Return the grid width for each pivot."""
        return self.lanes.take(np.maximum(pivots, ANY))

    def cells(
        self, prev_tokens: np.ndarray, pivots: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return each n-gram's cell id. It encodes the pivot, so pivots need not be shuffled."""
        grid_widths = self.lanes_of(pivots)
        hot = np.flatnonzero(grid_widths > 1)
        cells = pivots.copy()
        width = grid_widths[hot].astype(np.uint32)
        row, column = (
            tokens[hot].astype(np.uint32) % width for tokens in (prev_tokens, words)
        )
        cells[hot] += (row * width + column).astype(np.int64) << _ID_BITS
        return cells

    def addressed(self, ngrams: np.ndarray, *metrics: np.ndarray) -> list[np.ndarray]:
        """Return records of cell id, non-pivot tokens and metrics, sorted by cell id."""
        cells = self.cells(*ngrams[-3:])
        by_cell = np.argsort(cells)
        return [
            values[by_cell] for values in (cells, *ngrams[:-2], ngrams[-1], *metrics)
        ]


def sliding_windows(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return a view of all ``order``-token windows. Those not ending in ``BEGIN`` are n-grams."""
    return np.lib.stride_tricks.sliding_window_view(tokens, order).T


def unpack_records(records: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``Lexicon.addressed`` records into n-grams and metrics."""
    cells, *leading_tokens, words = records[:order]
    pivots = np.where(cells < 0, cells, cells & ((1 << _ID_BITS) - 1))
    return np.array([*leading_tokens, pivots, words]), records[order:]


def chunk_slices(count: int) -> list[slice]:
    """Return slices that split ``count`` n-grams into chunks of ``NGRAMS_PER_SLICE``."""
    return [
        slice(start, start + NGRAMS_PER_SLICE)
        for start in range(0, count, NGRAMS_PER_SLICE)
    ]


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each n-gram to a 64-bit key. Leading ``ANY`` padding does not affect the key."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for chunk in chunk_slices(len(keys)):
        keys[chunk] = reduce(extended, ngrams[:, chunk], keys[chunk])
    return keys


def extended(keys: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hash keys after appending one token to each n-gram."""
    return mix(keys + tokens).view(np.int64)


def sum_by_ngram(
    ngrams: np.ndarray, *metrics: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams and each metric's sum per n-gram. ``None`` counts occurrences."""
    unique_indices, *sums = sum_by_key(hash_ngrams(ngrams), *metrics)
    return ngrams.take(unique_indices, axis=1), *sums


def sum_by_key(keys: np.ndarray, *metrics: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Return the first index of each distinct key and the metric sums, as in ``sum_by_ngram``."""
    first_indices = first_occurrence_indices(keys)
    codes = np.arange(len(keys))
    unique_indices = np.flatnonzero(first_indices == codes)
    codes[unique_indices] = np.arange(len(unique_indices))
    codes = codes.take(first_indices)
    sums = np.zeros((len(metrics), len(unique_indices)), np.int64)
    for total, metric in zip(sums, metrics):
        np.add.at(
            total, codes, 1 if metric is None else metric.astype(np.int64, copy=False)
        )
    return unique_indices, *sums


def compute_count_threshold(counts: DataFrame, max_rows: int, min_count: int) -> int:
    """Return the lowest ``raw`` threshold >= ``min_count`` that keeps at most ``max_rows`` rows.

    Only the distinct counts are collected; there are fewer than the square root of twice their sum.
    """
    histogram = counts.filter(F.col("raw") >= min_count).groupBy("raw").count()
    for raw_count, num_rows in sorted(histogram.collect(), reverse=True):
        max_rows -= num_rows
        if max_rows < 0:
            return raw_count + 1
    return min_count

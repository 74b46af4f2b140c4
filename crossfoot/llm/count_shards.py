"""Compute statistics and probabilities from one shard of a model's n-gram counts.

Almost all the counts needed for a probability are local to the n-gram's cell. The rest are
aggregated across shards as *stats* records, each with a type, an n-gram padded with ``ANY``, and up
to four values.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from crossfoot.llm.batches import concat_ranges
from crossfoot.llm.key_index import KeyIndex
from crossfoot.llm.ngrams import (
    ANY,
    BEGIN,
    Lexicon,
    extended,
    hash_ngrams,
    sum_by_ngram,
)

# CONTEXT  context split across a grid: its total and the number of n-grams with count 1, 2 and 3+
# BIGRAM   bigram in a grid or ending in a rare word: its count, and later that word's count
# UNIGRAM  common word: its count from all remaining bigrams
# TALLY    n-gram order, stored in the word position: its count-of-counts for counts 1 to 4
# FREQUENT highest-order n-gram: its count
CONTEXT, BIGRAM, UNIGRAM, TALLY, FREQUENT = range(5)
STAT_COLUMNS = ("first", "second", "third", "fourth")
FREQUENT_COUNT = 8
# Scores are fixed-point integers (millionths), so sums do not depend on aggregation order.
UNITS = 1_000_000


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters shared by all shards: per-order ``discounts`` and the unigram distribution.

    ``common_counts`` holds the count of each common token, ``total`` is the count over all words,
    and ``unseen`` is the probability of a zero-count word.
    """

    discounts: Mapping[int, tuple[float, ...]]
    common_counts: np.ndarray
    total: int
    unseen: float

    def discounted(self, counts: np.ndarray, order: int) -> np.ndarray:
        """Subtract the discounts for the given n-gram order from ``counts``."""
        return counts - np.array([0, *self.discounts[order]]).take(
            np.minimum(counts, 3)
        )

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given word counts."""
        return self.discounted(counts, 1) / max(self.total, 1) + self.unseen

    @cached_property
    def common_unigrams(self) -> np.ndarray:
        """The unigram probability of each common token."""
        return self.unigram(self.common_counts)


class Shard:
    """N-gram model for a subset of cells, built from their merged raw counts and global stats."""

    def __init__(
        self,
        ngrams: np.ndarray,
        raw_counts: np.ndarray,
        stats: np.ndarray,
        smoothing: SmoothingParams,
    ) -> None:
        tokens, values = np.split(stats, [len(ngrams)])
        is_bigram = tokens[-1] != ANY
        orders = np.count_nonzero(tokens[:-1], axis=0) + 1
        self._smoothing, self._levels = smoothing, {}
        for level_ngrams, counts in _levels(ngrams, raw_counts):
            contexts, *context_stats = _aggregate_context_counts(level_ngrams, counts)
            ngram_mask, context_mask = (
                mask & (orders == len(level_ngrams)) for mask in (is_bigram, ~is_bigram)
            )
            discounted_counts = smoothing.discounted(
                np.append(values[0, ngram_mask], counts), len(level_ngrams)
            )
            total, *type_counts = map(np.append, values[:, context_mask], context_stats)
            backoff_mass = sum(
                map(np.multiply, smoothing.discounts[len(level_ngrams)], type_counts)
            )
            # An unseen context backs off entirely to the next lower order.
            self._levels[len(level_ngrams)] = (
                _NgramStatsTable(
                    [tokens[:, ngram_mask], level_ngrams], discounted_counts, unknown=0
                ),
                _NgramStatsTable(
                    [tokens[:-1, context_mask], contexts],
                    total,
                    backoff_mass,
                    unknown=1,
                ),
            )
            if len(level_ngrams) == 3:
                pivots, continuation_counts = sum_by_ngram(
                    contexts[1:, contexts[1] < 0], None
                )
        is_rare = tokens[-1] < 0
        unigram_probs = smoothing.unigram(
            np.append(values[1, is_rare], continuation_counts)
        )
        self._rare = _NgramStatsTable(
            [tokens[-1:, is_rare], pivots], unigram_probs, unknown=smoothing.unseen
        )

    def scores(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's contribution to its text's log probability, scaled by ``UNITS``.

        A rare word's count is not available in every cell, so it is first scored with the unigram
        probability of an unseen word. The correction is applied at the next n-gram, in the cell
        where that word is the pivot.
        """
        words = ngrams[-1]
        unseen_prob = self._smoothing.unseen
        common_probs = self._smoothing.common_unigrams.take(np.maximum(words, ANY))
        probs = unigram_probs = self._with_rare(words, common_probs.copy())
        for order, (ngram_table, context_table) in sorted(self._levels.items()):
            keys = hash_ngrams(ngrams[-order:-1])
            (discounted_counts,), (total, backoff_mass) = (
                ngram_table[extended(keys, words)],
                context_table[keys],
            )
            probs = (discounted_counts + backoff_mass * probs) / total
        pivot_correction = (
            self._with_rare(ngrams[-2], np.full(len(words), unseen_prob)) / unseen_prob
        )
        factor = probs / unigram_probs * common_probs * pivot_correction
        return np.rint(np.log(factor) * UNITS).astype(np.int64)

    def _with_rare(self, tokens: np.ndarray, unigram_probs: np.ndarray) -> np.ndarray:
        """Fill in the unigram probabilities of the rare tokens, in place."""
        rare_indices = np.flatnonzero(tokens < 0)
        (unigram_probs[rare_indices],) = self._rare[
            hash_ngrams(tokens[None, rare_indices])
        ]
        return unigram_probs


def compute_partial_stats(
    ngrams: np.ndarray, raw_counts: np.ndarray, lexicon: Lexicon
) -> Iterator[np.ndarray]:
    """Yield a shard's partial stats as matrices of record type, tokens and values."""

    def build_stats(
        stat_type: int, tokens: np.ndarray, *values: np.ndarray
    ) -> np.ndarray:
        stats = np.zeros(
            (1 + len(ngrams) + len(STAT_COLUMNS), tokens.shape[1]), np.int64
        )
        end = 1 + len(ngrams) - (stat_type == CONTEXT)
        stats[0], stats[end - len(tokens) : end] = stat_type, tokens
        stats[1 + len(ngrams) :][: len(values)] = values
        return stats

    for level_ngrams, counts in _levels(ngrams, raw_counts):
        in_grid = lexicon.lanes_of(level_ngrams[-2]) > 1
        if len(level_ngrams) == len(ngrams):
            yield build_stats(
                FREQUENT,
                level_ngrams[:, counts >= FREQUENT_COUNT],
                counts[counts >= FREQUENT_COUNT],
            )
        if len(level_ngrams) > 2:
            yield build_stats(
                CONTEXT,
                *_aggregate_context_counts(level_ngrams[:, in_grid], counts[in_grid]),
            )
        else:
            is_global = in_grid | (level_ngrams[-1] < 0)
            yield build_stats(BIGRAM, level_ngrams[:, is_global], counts[is_global])
            yield build_stats(
                UNIGRAM, *sum_by_ngram(level_ngrams[-1:, ~is_global], None)
            )
            counts = counts[~is_global]
        count_of_counts = np.bincount(np.minimum(counts, 5), minlength=5)[1:5, None]
        yield build_stats(TALLY, np.array([[len(level_ngrams)]]), *count_of_counts)


def replicate_stats_to_cells(stats: np.ndarray, lexicon: Lexicon) -> np.ndarray:
    """Replicate stats (tokens and values) to each cell that needs them, prepending the cell id."""
    prev_tokens, pivots, words = stats[: -len(STAT_COLUMNS)][-3:]
    n_rows, n_columns = (
        np.where(tokens == ANY, lexicon.lanes_of(pivots), 1)
        for tokens in (prev_tokens, words)
    )
    n_replicas = n_rows * n_columns
    source_indices = np.repeat(np.arange(len(n_replicas)), n_replicas)
    row, column = np.divmod(
        concat_ranges(np.zeros_like(n_replicas), n_replicas), n_columns[source_indices]
    )
    cells = lexicon.cells(
        prev_tokens[source_indices] + row,
        pivots[source_indices],
        words[source_indices] + column,
    )
    return np.vstack([cells, stats[:, source_indices]])


class _NgramStatsTable:
    """Lookup table keyed by n-gram hash. Duplicate keys resolve to the first array that has them."""

    def __init__(
        self, ngram_arrays: list[np.ndarray], *value_arrays: np.ndarray, unknown: float
    ) -> None:
        self._index = KeyIndex(
            np.concatenate([hash_ngrams(ngrams) for ngrams in ngram_arrays])
        )
        self._figures = np.full(
            (len(value_arrays[0]) + 1, len(value_arrays)), unknown, np.float64
        )
        for column, values in enumerate(value_arrays):
            self._figures[:-1, column] = values

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._figures.take(self._index.find(keys), axis=0).T


def _levels(
    ngrams: np.ndarray, raw_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct n-grams and their Kneser-Ney counts for each order down to bigrams.

    Lower orders use continuation counts: the number of distinct tokens preceding an n-gram. N-grams
    starting with ``BEGIN`` have no predecessor and keep their raw count. Input must be distinct.
    """
    yield ngrams, raw_counts
    while len(ngrams) > 2:
        ngrams, raw_counts, continuation_counts = sum_by_ngram(
            ngrams[1:], raw_counts, None
        )
        yield ngrams, np.where(ngrams[0] == BEGIN, raw_counts, continuation_counts)


def _aggregate_context_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    return sum_by_ngram(ngrams[:-1], counts, counts == 1, counts == 2, counts > 2)

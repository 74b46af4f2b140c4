"""Compute word shingle sets and their MinHash signatures for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from crossfoot.llm.batches import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    TokenizedTexts,
    mix,
    lengths_to_offsets,
    concat_ranges,
    build_translation_table,
)

_WORD_TABLE = build_translation_table(WHITE_SPACE, lower=True)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their shingles of ``shingle_words`` words have a Jaccard
    similarity of at least ``percent``. For a pair exactly at the threshold, ``miss_chance`` bounds
    the false negative rate of banding and, separately, of the signature check. The number of bands
    is derived from this bound.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.percent < 100:
            raise ValueError("Sizes must be positive, and percent from 1 to 99")

    @property
    def bands(self) -> int:
        """The number of LSH bands in a signature."""
        log_band_miss_prob = math.log1p(-((self.percent / 100) ** self.band_rows))
        return math.ceil(math.log(self.miss_chance) / log_band_miss_prob)

    @property
    def hashes(self) -> int:
        """The number of MinHash values in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values required to compare two texts."""
        n_hashes = self.hashes
        threshold = self.percent / 100
        binomial_pmf = (
            math.exp(
                math.log(math.comb(n_hashes, n_matches))
                + n_matches * math.log(threshold)
                + (n_hashes - n_matches) * math.log1p(-threshold)
            )
            for n_matches in range(n_hashes + 1)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two sorted, non-empty sets meet the Jaccard similarity threshold."""
        n_shared = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)

    def confirmed(self, left: set, right: set) -> bool:
        """Return whether two ``exact_shingles`` sets meet the Jaccard similarity threshold."""
        n_shared = len(left & right)
        return 100 * n_shared >= self.percent * (len(left) + len(right) - n_shared)


def exact_shingles(words: list[bytes], shingle_size: int) -> set[tuple[bytes, ...]]:
    """Return unhashed word shingles, for checks that cannot tolerate hash collisions."""
    if len(words) < shingle_size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[offset:] for offset in range(shingle_size))))


def words_of(text: bytes) -> list[bytes]:
    """Lowercase and split a text into the same words that ``shingle_sets`` hashes."""
    return text.lower().split()


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct, sorted 64-bit shingle hashes as a flat array with offsets."""
    words = TokenizedTexts.of(texts, _WORD_TABLE)
    # Zero-pad between texts so that a text shorter than the shingle size still yields one shingle.
    text_offsets = lengths_to_offsets(words.counts + shingle_size - 1)
    padded = np.zeros(text_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(text_offsets[:-1], words.counts)] = words.hashes()
    window_hashes = np.zeros(text_offsets[-1], np.uint64)
    for offset in range(shingle_size):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    shingles = mix(window_hashes[concat_ranges(text_offsets[:-1], counts)])
    bounds = lengths_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    distinct_idx = np.flatnonzero(is_first)
    return shingles[distinct_idx[:-1]], np.searchsorted(distinct_idx, bounds)


def signatures(shingles: np.ndarray, starts: np.ndarray, n_hashes: int) -> np.ndarray:
    """Compute one MinHash signature row for the shingle set at each offset in ``starts``.

    Each value is 16 bits of the set's minimum under one hash function. The functions come from the
    strongly universal multiply-add-shift family.
    """
    keys = shingles >> np.uint64(32)
    multipliers, addends = mix(np.arange(1, 2 * n_hashes + 1)).reshape(2, n_hashes)
    min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
    hashed = np.empty_like(keys)
    for row, multiplier, addend in zip(min_hashes, multipliers, addends):
        np.multiply(keys, multiplier, out=hashed)
        hashed += addend
        np.minimum.reduceat(hashed, starts, out=row)
    return (min_hashes.T >> np.uint64(32)).astype("<u2")

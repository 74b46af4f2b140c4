"""Suffix sorting and minimizer-based anchoring of the bytes within a single task.

A *window* is a substring of ``length`` bytes starting at some position in a text. Texts are passed
in the format returned by ``batches.flatten_binary``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from crossfoot.llm.batches import (
    LOW_BYTE_MASKS,
    HASH_MULTIPLIER,
    mix,
    sliding_uint64_view,
    run_bounds,
)

# Number of windows anchored per chunk, sized so that their hashes stay in the CPU cache.
_STRIDE = 1 << 15
_PLACE_MASK = np.uint64((1 << 24) - 1)
_ANCHOR_BYTES = 32


class Runs(NamedTuple):
    """Runs of consecutive windows sharing an anchor: ``size`` bytes at ``start`` in ``text``.

    ``twice`` flags runs whose anchor occurs at multiple positions, which may have internal repeats.
    """

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    twice: np.ndarray


def find_anchored_runs(
    data: bytes, bounds: np.ndarray, length: int, qgram_size: int | None = None
) -> Runs:
    """Group all windows into runs by anchor, the hash of a window's minimizer (minimum q-gram).

    The anchor depends only on the window's bytes, so identical windows have the same anchor, and
    adjacent windows usually do too. A larger ``qgram_size`` distinguishes more windows but produces
    shorter runs.
    """
    qgram_size = qgram_size or min(_ANCHOR_BYTES, (length + 1) // 2)
    # Also split runs at the start of each text and where windows would extend past its end.
    split_points = np.sort(np.concatenate([bounds, bounds - length + 1]))
    num_windows = int(bounds[-1]) - length + 1
    chunks = [np.zeros((4, 0), np.int64)]
    for offset in range(0, num_windows, _STRIDE):
        count = min(_STRIDE, num_windows - offset)
        view = sliding_uint64_view(data)[offset : offset + count + length - 1]
        hashes, positions = _find_minimizers(view, length, qgram_size)
        anchors = hashes[positions]
        is_boundary = np.ones(count + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[
            split_points[
                slice(*np.searchsorted(split_points, [offset, offset + count]))
            ]
            - offset
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        first_idx = boundaries[:-1]
        last_idx = boundaries[1:] - 1
        anchors, may_repeat = (
            mix(anchors[first_idx]).view(np.int64),
            positions[first_idx] != positions[last_idx],
        )
        chunks.append(
            np.array(
                [offset + first_idx, last_idx - first_idx + length, anchors, may_repeat]
            )
        )
    starts, sizes, anchors, may_repeat = np.concatenate(chunks, axis=1)
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    in_bounds = starts + sizes <= bounds[text_idx + 1]
    return Runs(
        *(
            values[in_bounds]
            for values in (
                text_idx,
                starts - bounds[text_idx],
                sizes,
                anchors,
                may_repeat,
            )
        )
    )


def bucket_pointers(
    data: bytes, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``length`` bytes (based on Schürmann and Stoye, 2007).

    Returns the bucket pointer for each position, and the windows in non-singleton buckets, in
    suffix order. Comparing the pointers of two windows is equivalent to comparing their bytes.

    Suffixes are first bucketed by q-gram. Each bucket is then refined by sorting on the pointers of
    the suffixes at a later offset. Those pointers were refined in the previous pass, so the sorted
    depth doubles on every pass. Suffixes in singleton buckets are skipped in later passes.
    """
    depth = min(8, length)
    suffix_lengths = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    pointers = np.zeros(bounds[-1], np.int64)
    suffixes = np.flatnonzero(suffix_lengths >= depth)
    suffixes = _refine_buckets(
        pointers,
        suffixes,
        (sliding_uint64_view(data)[suffixes] & LOW_BYTE_MASKS[depth]).byteswap(),
    )
    for offset in _doubling_offsets(depth, length):
        depth += offset
        suffixes = suffixes[suffix_lengths[suffixes] >= depth]
        keys = (pointers[suffixes] << 32) | pointers[suffixes + offset]
        suffixes = _refine_buckets(pointers, suffixes, keys)
    return pointers, suffixes


def find_duplicate_windows(data: bytes, bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the sorted positions of windows that duplicate an earlier window."""
    pointers, positions = bucket_pointers(data, bounds, length)
    bucket_bounds = run_bounds(pointers[positions])
    first_positions = np.repeat(
        np.minimum.reduceat(positions, bucket_bounds[:-1]), np.diff(bucket_bounds)
    )
    return np.sort(positions[positions != first_positions])


def _refine_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split buckets by key, update ``pointers`` in place and return the suffixes still tied."""
    old_pointers = pointers[suffixes]
    order = np.argsort(keys)
    suffixes = suffixes[order]
    old_bounds = run_bounds(old_pointers)
    new_bounds = run_bounds(keys[order])
    sizes = np.diff(new_bounds)
    deltas = np.repeat(new_bounds[:-1], sizes) - np.repeat(
        old_bounds[:-1], np.diff(old_bounds)
    )
    pointers[suffixes] = old_pointers + deltas
    return suffixes[np.repeat(sizes > 1, sizes)]


def _find_minimizers(
    view: np.ndarray, length: int, qgram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the q-gram hash at each position and the position of each window's minimizer."""
    prefix_size = min(8, qgram_size)
    hashes = (
        view[: len(view) - prefix_size + 1] & LOW_BYTE_MASKS[prefix_size]
    ) * HASH_MULTIPLIER
    for offset in _doubling_offsets(prefix_size, qgram_size):
        hashes = (hashes[:-offset] ^ (hashes[:-offset] >> np.uint64(29))) + hashes[
            offset:
        ]
        hashes *= HASH_MULTIPLIER
    minimizers = (hashes & ~_PLACE_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for offset in _doubling_offsets(1, length - qgram_size + 1):
        minimizers = np.minimum(minimizers[:-offset], minimizers[offset:])
    return hashes, (minimizers & _PLACE_MASK).view(np.int64)


def _doubling_offsets(width: int, target_width: int) -> Iterator[int]:
    """Yield offsets that grow ``width`` to ``target_width``, at most doubling it each step."""
    while width < target_width:
        offset = min(width, target_width - width)
        width += offset
        yield offset

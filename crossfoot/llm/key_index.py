"""A vectorized hash index for looking up arrays of 64-bit keys.

Each key hashes to a slot in a table, and the few that collide overflow into a smaller table.
Every step is a single pass over an array, so the CPU can fetch many slots at once; probing one
key at a time would stall on memory for each lookup.
"""

from __future__ import annotations

import numpy as np

from crossfoot.llm.batches import HASH_MULTIPLIER


class KeyIndex:
    """Maps keys to their array indices. Pickled with its hash tables, so tasks don't rebuild them."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys, self._tables = keys, []
        _build_hash_tables(keys, np.arange(len(keys)), self._tables)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key's first occurrence, or -1 if it is not found."""
        return self._find(keys, 0)

    def _find(self, keys: np.ndarray, level: int) -> np.ndarray:
        if level == len(self._tables) or not len(keys):
            return np.full(len(keys), -1)
        table = self._tables[level]
        indices = table.take(_hash_to_slots(keys, table, level)).astype(np.int64)
        collisions = np.flatnonzero((self._keys.take(indices) != keys) & (indices >= 0))
        indices[collisions] = self._find(keys.take(collisions), level + 1)
        return indices


def first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each key's first occurrence."""
    return _build_hash_tables(keys, np.arange(len(keys)), [])


def _build_hash_tables(
    keys: np.ndarray, indices: np.ndarray, tables: list[np.ndarray]
) -> np.ndarray:
    """Append tables until all keys at ``indices`` are stored. Return their first-occurrence indices."""
    if not len(indices):
        return indices
    level_keys = keys.take(indices) if tables else keys
    table = np.full(2 << len(level_keys).bit_length(), -1, np.int32)
    slots = _hash_to_slots(level_keys, table, len(tables))
    # The last write to a slot wins, so write in reverse to keep the first occurrence.
    table[slots[::-1].copy()] = indices[::-1].astype(np.int32)
    tables.append(table)
    first_indices = table.take(slots).astype(np.int64)
    collisions = np.flatnonzero(keys.take(first_indices) != level_keys)
    first_indices[collisions] = _build_hash_tables(
        keys, indices.take(collisions), tables
    )
    return first_indices


def _hash_to_slots(keys: np.ndarray, table: np.ndarray, level: int) -> np.ndarray:
    slots = keys.view(np.uint64) * np.uint64(
        pow(int(HASH_MULTIPLIER), level + 1, 1 << 64)
    )
    slots >>= np.uint64(65 - len(table).bit_length())
    return slots.view(np.int64)

"""Test vectorized key lookups against a Python dict."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from crossfoot.llm.key_index import KeyIndex, first_occurrence_indices

KEYS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-5, 5))


def assert_matches_dict(keys, extra_keys):
    first_index = {key: i for i, key in reversed(list(enumerate(keys)))}
    indexed_keys = np.array(keys, np.int64)
    lookup_keys = np.array(keys + extra_keys, np.int64)

    assert KeyIndex(indexed_keys).find(lookup_keys).tolist() == [
        first_index.get(key, -1) for key in keys + extra_keys
    ]
    assert first_occurrence_indices(indexed_keys).tolist() == [
        first_index[key] for key in keys
    ]


@given(KEYS, KEYS)
def test_lookup_returns_first_occurrence_index(keys, extra_keys):
    assert_matches_dict(keys, extra_keys)


def test_lookup_handles_hash_collisions():
    rng = np.random.default_rng(1)
    keys, extra_keys = rng.integers(-(2**63), 2**63 - 1, (2, 100_000))

    assert_matches_dict(rng.choice(keys, 250_000).tolist(), extra_keys.tolist())

"""Test the utilities shared by the corpus operators."""

from itertools import accumulate, pairwise
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossfoot.llm import batches, expressions, parcels, scratch
from tests.support import sort_rows, plan_text, rows

SPANS_TYPE = "array<struct<start: long, end: long>>"


@settings(deadline=None)
@given(st.lists(st.text("ab \n\0é", max_size=40)), st.integers(0, 3))
def test_tokens_match_bytes_split_and_hash_consistently(texts, offset):
    encoded = pa.array([text.encode() for text in texts], pa.binary())[offset:]
    tokenized = batches.TokenizedTexts.of(
        encoded, batches.build_translation_table(batches.WHITE_SPACE, lower=False)
    )
    tokens = tokenized.spellings().to_pylist()

    assert [tokens[a:b] for a, b in pairwise(tokenized.bounds)] == [
        t.as_py().split() for t in encoded
    ]
    assert (
        len(set(zip(tokens, tokenized.hashes())))
        == len(set(tokens))
        == len(set(tokenized.hashes()))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), min_size=1), st.integers(1, 4))
def test_rebatch_by_key_never_splits_a_group(keys, batch_size):
    input_batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(input_batches, "key")
    ]

    assert sum(keys_per_batch, []) == sorted(keys)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(keys_per_batch)
    )


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2)))
def test_shard_routing_preserves_records(records):
    keys, values = np.array(records, np.int64).reshape(-1, 2).T
    routed_batch = parcels.ShardRouter(partitions=1, shards=3).wrap(7, keys, values)
    tables = [
        table for shard in parcels.group_by_shard([routed_batch]) for _, table in shard
    ]

    assert sorted(tuple(record) for table in tables for record in table.T) == sorted(
        records
    )


def test_exclusive_scan_handles_arrays_of_any_length(frame):
    arrays = [list(range(size)) for size in (0, 1, 2, 3, 4, 9, 10, 1_000)]
    df = frame("numbers array<int>", *zip(arrays))
    prefix_sums = expressions.exclusive_scan(F.col("numbers"), lambda acc, x: acc + x)

    for numbers, totals in df.select("numbers", prefix_sums).collect():
        assert totals == list(accumulate(numbers, initial=0))[:-1]


def test_merges_nested_overlapping_and_adjacent_spans(frame):
    spans = [(0, 2), (2, 3), (5, 9), (6, 7), (8, 10), (12, 13)]
    df = frame(
        f"text string, spans {SPANS_TYPE}", ("abcdéfghij😀lmn", spans), ("whole", [])
    )
    merged = expressions.merge_spans(F.col("spans"))

    assert rows(
        df.select(expressions.substrings_outside_spans(F.col("text"), merged), merged)
    ) == [
        (["", "dé", "😀l", "n"], [(0, 3), (5, 10), (12, 13)]),
        (["whole"], []),
    ]


def test_stored_table_is_broadcast_only_within_size_limit(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = scratch.store(spark.range(10), largest=F.max("id"))

    assert (table.rows, table.figures["largest"]) == (10, 9)
    assert "Broadcast" in plan_text(spark.range(5).join(table.side, "id"))
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 10)
    assert "Broadcast" not in plan_text(spark.range(5).join(table.side, "id"))

    data_file = Path(urlsplit(table.frame.inputFiles()[0]).path)
    table.discard()
    assert not data_file.exists()


@pytest.mark.parametrize(
    "words", [0, 2, 1 << 20], ids=["no_sieve", "full_sieve", "roomy_sieve"]
)
def test_bloom_filter_preserves_join_results(frame, no_broadcasts, monkeypatch, words):
    monkeypatch.setattr(scratch, "MAX_SIEVE_WORDS", words)
    lookup = {key: f"mark {key}" for key in range(-100, 100, 5)}
    table = scratch.store(
        frame("key long, mark string", *lookup.items(), (None, "no key"))
    )
    keys = [*range(-150, 150), 0, 0, 1, None]
    int_keys_df = frame("key int", *zip(keys))
    expected = {
        "left": [(key, lookup.get(key)) for key in keys],
        "inner": [(key, lookup[key]) for key in keys if key in lookup],
        "left_semi": [(key,) for key in keys if key in lookup],
        "left_anti": [(key,) for key in keys if key not in lookup],
    }

    for join_type, expected_rows in expected.items():
        assert rows(table.joined_to(int_keys_df, ["key"], join_type)) == sort_rows(
            expected_rows
        )


def test_bloom_filter_rejects_most_absent_keys_without_shuffle(spark, no_broadcasts):
    table = scratch.store(spark.range(0, 100_000, 10))
    candidates_df, unmatched_df = table.sift(spark.range(100_000), ["id"])

    assert candidates_df.filter("id % 10 = 0").count() == 10_000
    assert 100_000 - unmatched_df.count() == candidates_df.count() < 11_000
    assert "hashpartitioning" not in plan_text(candidates_df) + plan_text(unmatched_df)


def test_deduplicates_rows_by_id(frame):
    input_rows = [(1, "a"), (1, "b"), (1, "b"), (1, None), (2, None), (None, "c")]
    deduplicated_df = scratch.deduplicate_by_id(
        frame("doc_id long, text string", *input_rows)
    )

    assert rows(deduplicated_df) == [(1, "b"), (2, None)]

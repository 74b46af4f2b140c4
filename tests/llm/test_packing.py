"""Test token IDs against the tokenizer, and both packers against reference best-fit decreasing."""

import random
import zlib
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crossfoot.llm import queries, tokens
from crossfoot.llm.packing import pack_best_fit
from crossfoot.llm.token_matrices import (
    best_fit_decreasing,
    unpack_sequences,
    write_token_matrices,
)
from crossfoot.llm.tokens import TokenizationConfig, cut_pieces, token_pieces
from tests.llm import plain
from tests.support import sort_rows, rows

EDGE_CASE_FRAGMENTS = [
    *"aAbJIzZéÉßİΣ中😀19 .,!?:;'<>|=\t\n\0\x1c\x85\xa0　̸̌́̇",
    *("'s", "'RE", "The ", "word", "<|endoftext|>", "<|ENDOFTEXT|>", "..."),
]


@pytest.fixture(scope="module")
def tokenization():
    return TokenizationConfig.named(queries.TOKENIZER, queries.END_ID)


@pytest.fixture(scope="module")
def encode(tokenization):
    tokenizer = Tokenizer.from_file(tokenization.tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def sample_ids(sample_texts, encode):
    return {doc_id: encode(text) for doc_id, text in sample_texts.items()}


def tokenize_in_task(texts, tokenization):
    encoded = pa.array([text.encode() for text in texts], pa.binary())
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": encoded})
    chunks = (
        ids
        for chunk_batch in cut_pieces([batch], tokenization)
        for ids in chunk_batch["ids"].to_pylist()
    )
    return [np.frombuffer(ids, "<u4").tolist() for ids in chunks]


def count_sequences(packed_rows, capacity):
    """Return the sequence count, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert list(offsets) == list(accumulate(lengths, initial=0))[:-1]
        assert sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def unpack_documents(sequences_df, dtype="<u2"):
    documents = defaultdict(list)
    for row in sorted(
        unpack_sequences(sequences_df).collect(), key=lambda row: row.start
    ):
        documents[row.doc_id] += np.frombuffer(row.ids, dtype).tolist()
    return documents


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenization, encode, texts):
    assert tokenize_in_task(texts, tokenization) == [encode(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(
    tokenization, encode, sample_texts, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 50)
    for text in list(sample_texts.values())[:10]:
        assert sum(tokenize_in_task([text], tokenization), []) == encode(text)


def test_whitespace_preserving_tokenizer_encodes_full_text():
    config = TokenizationConfig.named("byte_bpe_50k.json", 50_256)
    text = "Two  spaces,\n\nThen more."
    expected = Tokenizer.from_file(config.tokenizer_file).encode(
        text, add_special_tokens=False
    )

    assert tokenize_in_task([text, ""], config) == [[*expected.ids, 50_256], [50_256]]


def test_sample_packing_is_near_optimal(spark, data_dir, sample_ids):
    packed_rows = queries.packed_sequences(spark, data_dir).collect()
    expected_chunks = [
        (
            doc_id,
            start // 4096,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4").tobytes()),
        )
        for doc_id, ids in sample_ids.items()
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]

    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected_chunks)
    assert (
        count_sequences(packed_rows, 4096)
        <= sum(map(len, sample_ids.values())) // 4096 + 2
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [random.Random(n).randint(1, 64) for n in range(600)],
        [33] * 50 + [1] * 3_000,
        [22] * 31 + [21] * 31 + [20] * 31 + [64, 64],
    ],
    ids=["uniform", "mostly_tiny", "thirds"],
)
def test_packing_efficiency_matches_best_fit_decreasing(frame, settings, lengths):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed_rows = pack_best_fit(
        frame("id long, length int", *enumerate(lengths)), 64, ["id"]
    ).collect()

    assert sorted(row[:2] for row in packed_rows) == list(enumerate(lengths))
    assert count_sequences(packed_rows, 64) <= 1.01 * len(
        plain.best_fit_remaining_capacity(lengths, 64)
    )


def test_assigns_chunk_to_best_fit_sequence(frame):
    chunks_df = frame(
        "id string, length int", ("a", 7), ("b", 6), ("c", 8), ("d", 3), ("e", 2)
    )
    expected = [("a", 1, 0), ("b", 2, 0), ("c", 0, 0), ("d", 1, 7), ("e", 0, 8)]

    assert (
        rows(pack_best_fit(chunks_df, 10, ["id"]), "id", "sequence_id", "offset")
        == expected
    )


def test_packing_is_independent_of_partitioning(frame):
    chunks_df = frame("id long, length int", *((n, 3 + n % 5) for n in range(100)))
    baseline_df, repartitioned_df = (
        pack_best_fit(df, 10, ["id"]) for df in (chunks_df, chunks_df.repartition(5))
    )

    assert rows(baseline_df) == rows(repartitioned_df)


def test_packs_all_edge_case_rows(frame, tokenization, encode):
    texts = [
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (None, "no id"),
        (4, "word " * 50_001),
    ]
    documents_df = frame(
        "doc_id long, text string, length int", *((*row, -1) for row in texts)
    )
    chunks_df = token_pieces(documents_df, replace(tokenization, sequence_length=1_000))
    conflicting_columns_df = chunks_df.selectExpr(
        "*", "'kept' AS size", "'kept' AS row", "'old' AS offset"
    )
    packed_rows = pack_best_fit(
        conflicting_columns_df, 1_000, ["doc_id", "piece"]
    ).collect()

    assert sum(row.length for row in packed_rows) == sum(
        len(encode(text)) for _, text in texts
    )
    assert [row.length for row in packed_rows if row.doc_id in (1, 2)] == [1, 1]
    assert {(row.size, row.row) for row in packed_rows} == {("kept", "kept")}
    assert count_sequences(packed_rows, 1_000) == 51


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(frame, length):
    with pytest.raises(Exception, match="length must be from 1 to 10"):
        pack_best_fit(frame("id long, length int", (1, length)), 10, ["id"])


def test_empty_input_returns_no_sequences(corpus, tokenization, folder):
    assert rows(queries.pack_documents(corpus([]))) == []
    assert rows(write_token_matrices(corpus([]), f"{folder}/ids", tokenization)) == []


@settings(deadline=None)
@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.lists(st.integers(1, n)), st.just(n))
    )
)
def test_segment_tree_best_fit_matches_reference(case):
    lengths, capacity = case
    bins = best_fit_decreasing(lengths, capacity)
    remaining_capacities = sorted(
        capacity - sum(lengths[item] for item in items) for items in bins
    )

    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert remaining_capacities == plain.best_fit_remaining_capacity(lengths, capacity)


def test_sample_matrices_contain_all_tokens(spark, data_dir, sample_ids, folder):
    sequences_df = queries.token_matrices(spark, data_dir, folder)
    sequence_rows = sequences_df.collect()

    assert unpack_documents(sequences_df) == sample_ids
    assert len(sequence_rows) <= 1.01 * sum(map(len, sample_ids.values())) / 4096
    for row in sequence_rows:
        expected_positions = [
            i for start, end in pairwise(row.cu_seqlens) for i in range(end - start)
        ]
        padding = [0] * (4096 - row.n_tokens)
        assert (
            np.frombuffer(row.position_ids, "<u2").tolist()
            == expected_positions + padding
        )
        assert np.frombuffer(row.input_ids, "<u2")[row.n_tokens :].tolist() == padding


def test_edge_case_rows_round_trip_with_small_shards_and_uint32_ids(
    frame, settings, tokenization, encode, folder
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    texts = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (4, "a b c " * 9_000),
        (5, "twice"),
        (5, "twice"),
    ]
    documents_df = frame(
        "doc_id long, text string, input_ids int", *((*row, 0) for row in texts)
    )
    config = replace(tokenization, sequence_length=64)
    sequences_df = write_token_matrices(
        documents_df, f"{folder}/ids", config, 70_000, shard_tokens=1
    )
    expected = {doc_id: encode(text) for doc_id, text in texts} | {
        5: encode("twice") * 2
    }

    assert unpack_documents(sequences_df, "<u4") == expected
    assert sequences_df.select("sequence_id").distinct().count() == sequences_df.count()


def test_sequence_count_is_stable_across_partition_counts(spark, data_dir, folder):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenization = TokenizationConfig.named(queries.TOKENIZER, queries.END_ID)
    single_partition_df, multi_partition_df = (
        write_token_matrices(
            documents_df.repartition(num_partitions),
            f"{folder}/{num_partitions}",
            tokenization,
        )
        for num_partitions in (1, 64)
    )

    assert (
        multi_partition_df.count()
        == multi_partition_df.select("sequence_id").distinct().count()
    )
    assert multi_partition_df.count() <= 1.01 * single_partition_df.count()


def test_equal_length_chunks_are_packed_in_stable_order():
    assert best_fit_decreasing([2, 3, 2, 3, 2], capacity=5) == [[1, 2], [3, 0], [4]]

"""Test repeated passage removal against a reference that enumerates every window."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.llm import parcels, queries, repeats, suffixes
from crossfoot.llm.batches import flatten_binary
from crossfoot.llm.repeats import SKEWED_BUCKET_BYTES, remove_repeats
from tests.llm import plain
from tests.support import final_plan, sort_rows, rows

TEXTS = st.lists(
    st.tuples(st.text("ab\0é", max_size=12), st.integers(1, 9)).map(
        lambda p: p[0] * p[1]
    ),
    max_size=5,
).map(lambda texts: [text.encode() for text in texts])


@settings(deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_bucket_pointers_sort_windows_lexicographically(texts, length):
    data, bounds = flatten_binary(pa.array(texts, pa.binary()))
    pointers, _ = suffixes.bucket_pointers(data, bounds, length)
    starts = [
        pos
        for start, end in zip(bounds, bounds[1:])
        for pos in range(start, end - length + 1)
    ]
    ranked = sorted({(pointers[pos], data[pos : pos + length]) for pos in starts})

    assert [window for _, window in ranked] == sorted({window for _, window in ranked})
    assert len({pointer for pointer, _ in ranked}) == len(ranked)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 70))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, length):
    runs = suffixes.find_anchored_runs(
        *flatten_binary(pa.array(texts, pa.binary())), length
    )
    covered, anchors = [], {}
    for text_index, start, size, anchor, _ in zip(*runs):
        for pos in range(start, start + size - length + 1):
            covered.append((text_index, pos))
            assert (
                anchors.setdefault(texts[text_index][pos : pos + length], anchor)
                == anchor
            )

    assert covered == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - length + 1)
    ]


def test_repeat_removal_matches_reference_on_sample_documents(
    spark, data_dir, sample_texts
):
    expected = [
        (doc_id, size, size - len(retained), len(spans), plain.sha256(retained))
        for doc_id, size, spans, retained in plain.repeated_passages(sample_texts, 100)
    ]

    assert rows(queries.repeated_passages(spark, data_dir)) == sort_rows(expected)


@pytest.mark.parametrize(
    ("length", "crowded_bytes"), [(100, SKEWED_BUCKET_BYTES), (100, 900), (7, 60)]
)
def test_handles_boundary_lengths_and_skewed_buckets(
    corpus, settings, monkeypatch, length, crowded_bytes
):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(length)

    def random_text(size):
        return "".join(rng.choices("abcdeé", k=size))

    shared = "".join(rng.choices("uvwxyz", k=400))
    texts = [
        random_text(rng.randrange(150))
        + shared[start : start + size]
        + random_text(rng.randrange(150))
        for size in (length - 1, length, length + 1, 3 * length) * 12
        for start in [rng.randrange(100)]
    ]
    texts += [
        *texts[:5] * 3,
        "a" * 350,
        "xyz" * 90,
        random_text(60) * 3,
        shared[:60],
        shared[60:130],
    ]
    documents = dict(zip(rng.sample(range(-99, 2**40), len(texts)), texts))
    result_df = remove_repeats(corpus(documents).repartition(3), length, crowded_bytes)

    assert rows(result_df.drop("kept_text")) == sort_rows(
        plain.repeated_passages(documents, length)
    )


def test_near_duplicates_produce_few_spans_per_document(corpus, monkeypatch):
    rng = random.Random(4)
    repeated_spans = repeats._repeated_spans
    span_counts = []
    words = plain.prose(rng, 200)
    positions = (rng.randrange(len(words)) for _ in range(2_000))
    texts = {
        n: " ".join([*words[:pos], f"x{n}", *words[pos + 1 :]])
        for n, pos in enumerate(positions)
    }

    def spy_repeated_spans(*args):
        for spans_df in repeated_spans(*args):
            span_counts.append(spans_df.count())
            yield spans_df

    monkeypatch.setattr(repeats, "_repeated_spans", spy_repeated_spans)
    result_df = remove_repeats(corpus(texts).repartition(8), crowded_bytes=20_000)

    assert rows(result_df.drop("kept_text")) == sort_rows(
        plain.repeated_passages(texts, 100)
    )
    assert len(span_counts) > 1 and sum(span_counts) < 10 * len(texts)


def test_handles_nulls_duplicate_ids_and_multibyte_text(frame):
    long_text = " ".join(map(str, range(60_000)))
    texts = {1: None, 2: "", 3: long_text, 4: long_text[5:] + "é" + long_text}
    texts |= {5: "é" * 60, 6: "Ã" + "é" * 50 + "à"}
    input_rows = [*texts.items(), (3, long_text), (3, ""), (None, long_text)]
    documents_df = frame(
        "doc_id long, text string, spans int", *((*row, 0) for row in input_rows)
    )
    actual = remove_repeats(documents_df).collect()

    assert sort_rows(row[:4] for row in actual) == sort_rows(
        plain.repeated_passages(texts, 100)
    )
    assert {row.doc_id: row.kept_text for row in actual}[6] == "Ã�"


def test_documents_are_shuffled_once(spark, data_dir, no_broadcasts):
    plan = final_plan(queries.repeated_passages(spark, data_dir))

    assert plan.count("ReusedExchange") == 1


def test_empty_corpus_returns_no_rows(corpus):
    assert rows(remove_repeats(corpus([]))) == []

"""Test that each pipeline stage's transformations propagate downstream. Added rows are synthetic."""

import pytest

import corpus_pipeline
from crossfoot.llm import queries
from crossfoot.llm.scratch import broadcast_value, store, store_with_cleanup
from crossfoot.storage import exists
from tests.llm import plain
from tests.support import rows, read_table_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def stage_inputs(monkeypatch):
    """Capture each stage's input rows while the pipeline runs."""
    captured_inputs = []

    def capture_input(stage):
        def run(spark, documents_df, data_dir):
            assert documents_df.columns == list(corpus_pipeline.DOCUMENT_COLUMNS)
            captured_inputs.append({row.doc_id: row for row in documents_df.collect()})
            return stage(spark, documents_df, data_dir)

        return run

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return captured_inputs


def test_each_stage_receives_full_output_of_previous_stage(
    spark, data_dir, stage_inputs
):
    packed_df = corpus_pipeline.run(spark, data_dir)
    raw, filtered, deduplicated, decontaminated, redacted = (
        {doc_id: row.text for doc_id, row in documents.items()}
        for documents in stage_inputs
    )
    benchmark_items = [
        (row["item_id"], row["text"]) for row in read_table_rows(data_dir, "benchmark")
    ]
    high_quality_ids = {
        row["doc_id"] for row in read_table_rows(data_dir, "labels") if row["quality"]
    }

    assert len(filtered) < 0.92 * len(raw) and len(
        high_quality_ids - filtered.keys()
    ) < 0.02 * len(high_quality_ids)
    assert set(deduplicated) == {
        row[0] for row in plain.near_duplicates(filtered, 5) if row[3]
    }
    assert not any(
        n_leaked
        for _, _, n_leaked, _ in plain.find_leaks(decontaminated, benchmark_items)
    )
    for doc_id, n_words, n_leaked, _ in plain.find_leaks(deduplicated, benchmark_items):
        assert (doc_id in decontaminated) == (2 * n_leaked <= n_words)
        assert n_leaked or decontaminated[doc_id] == deduplicated[doc_id]
    assert any(map(plain.certain_personal_data, decontaminated.values()))
    assert not any(map(plain.certain_personal_data, redacted.values()))
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1].values())
    assert (
        {doc_id for (doc_id,) in rows(packed_df, "doc_id")}
        == set(redacted)
        == set(decontaminated)
    )


def test_pipeline_handles_edge_case_rows(spark, frame, data_dir):
    text = "the of and to " * 20 + "a@b.example"
    input_rows = [
        (1, None, None, None, None),
        (2, "", "en", "s", 0),
        (None, text, "en", "s", 1),
    ]
    input_rows += [
        (3, text, None, None, None),
        (3, text, None, None, None),
        (4, text, "en", "s", 1),
    ]
    documents_df = frame(DOCUMENT_SCHEMA, *input_rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = store(
            stage(
                spark, documents_df.selectExpr("*", "0 AS kept", "0 AS spans"), data_dir
            )
        ).frame

    assert rows(documents_df) == [
        (3, "the of and to " * 20 + "<EMAIL>", None, None, 287)
    ]
    assert rows(
        corpus_pipeline.pack_sequences(spark, documents_df, data_dir), "doc_id"
    ) == [(3,)]
    (sequence,) = queries.token_sequences(documents_df).collect()
    assert sequence.pieces == [(0, len(sequence.ids) // 4, 3, 0)]
    assert int.from_bytes(sequence.ids[-4:], "little") == queries.END_ID


@pytest.mark.parametrize(
    ("name", "surviving"),
    [
        ("quality_classifier", [3, 5, 6]),
        ("near_dedup", [1, 2, 3, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 5, 6]),
        ("pii", [None, 1, 2, 3, 3, 5, 6]),
        ("packing", [None, 1, 2, 3, 3, 5, 6]),
    ],
)
def test_stage_handles_edge_case_rows_and_long_text_in_isolation(
    spark, frame, data_dir, name, surviving
):
    short_text = "the of and to the in"
    long_text = " ".join(f"w{n}" for n in range(100_000)) + " a@b.example"
    input_rows = [
        (1, None, None, None, None),
        (2, "", "en", "s", 0),
        (None, short_text, "en", "s", 1),
    ]
    input_rows += [
        *[(3, short_text, None, None, None)] * 2,
        (5, long_text, "xx", "s", 1),
        (6, long_text, "xx", "s", 1),
    ]
    documents_df = frame(DOCUMENT_SCHEMA, *input_rows).selectExpr(
        "*", "0 AS kept", "0 AS spans", "0 AS piece"
    )
    result_df = store(
        dict(corpus_pipeline.STAGES)[name](spark, documents_df, data_dir)
    ).frame

    if name == "packing":
        assert (
            result_df.filter("doc_id = 5").agg({"length": "sum"}).first()[0] > 100_000
        )
        result_df = result_df.filter("piece = 0")
    else:
        expected_text = (
            long_text.replace("a@b.example", "<EMAIL>") if name == "pii" else long_text
        )
        assert rows(result_df.filter("doc_id = 5"), "text") == [(expected_text,)]
    assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == surviving


def test_stage_releases_intermediate_resources(spark):
    resources = []

    def build():
        resources.extend([store(spark.range(3)), broadcast_value(spark, "value")])
        return resources[0].frame

    assert rows(store_with_cleanup(build).frame) == [(0,), (1,), (2,)]
    assert (
        not exists(spark, resources[0]._path) and not resources[1]._jbroadcast.isValid()
    )


def test_pipeline_handles_empty_input(spark, frame, folder):
    schemas = {
        "documents": DOCUMENT_SCHEMA,
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        frame(schema).write.parquet(f"{folder}/{name}.parquet")

    assert rows(corpus_pipeline.run(spark, folder)) == []

"""Test PII detection and redaction against reference patterns and held-out sentences.

All addresses, numbers and credentials here are synthetic.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossfoot.llm import pii, queries
from crossfoot.llm.boosting import BoostedTrees
from crossfoot.llm.pii_examples import generate_synthetic_examples
from tests.llm import plain
from tests.support import final_plan, sort_rows, rows

HIGH_CONFIDENCE_TYPES = ("email", "ip", "card", "phone")
TEXT_FRAGMENTS = [
    *"a@.-+ ()019é😀\n",
    *(
        "x@y.example",
        "1.2.3.4",
        "256",
        "0255",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ),
]


@pytest.fixture(scope="module")
def detector(spark, data_dir):
    return queries.fit_corpus_detector(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )


def listed(spans):
    return ",".join(":".join(map(str, span)) for span in spans)


def test_sample_pii_matches_reference_patterns(spark, data_dir, sample_texts):
    result_df = queries.personal_data(spark, data_dir)
    expected = []
    for doc_id, text in sample_texts.items():
        spans = plain.certain_personal_data(text)
        counts = Counter(pii_type for pii_type, _, _ in spans)
        expected.append(
            (
                doc_id,
                *(counts[pii_type] for pii_type in HIGH_CONFIDENCE_TYPES),
                plain.sha256(listed(spans)),
            )
        )
    actual = result_df.collect()

    assert sort_rows(row[:-1] for row in actual) == sort_rows(expected)
    for row in actual:
        high_confidence_spans = [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in HIGH_CONFIDENCE_TYPES
        ]
        assert plain.sha256(",".join(high_confidence_spans)) == row.base_sha256
        assert not row.spans or any(map(str.isdigit, sample_texts[row.doc_id]))
    plan = final_plan(result_df)
    assert "Python" not in plan and "Exchange" not in plan


def test_adjacent_and_overlapping_matches_use_code_point_offsets(corpus, detector):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(500)
    ]

    for text, spans in (
        pii.redact(corpus(texts), detector).select("text", "spans").collect()
    ):
        high_confidence_spans = [
            span[:3] for span in spans if span.kind in HIGH_CONFIDENCE_TYPES
        ]
        assert high_confidence_spans == plain.certain_personal_data(text), text


def test_context_disambiguates_spans_with_same_format(corpus, detector):
    expected = {
        "Please call 5550100199 today": "Please call <LOCAL_PHONE> today",
        "Your order 5550100199 has shipped": None,
        "She was born on 03/04/1985 in Paris": "She was born on <BIRTH_DATE> in Paris",
        "The minutes of 03/04/1985 are lost": None,
        "set password=0a1b2c3d4e5f6a7b8c first": "set password=<CREDENTIAL> first",
        "see commit 0a1b2c3d4e5f6a7b8c9d0a1b2c3d4e5f6a7b8c9d": None,
        "I am jo [at] example [dot] org.": "I am <SPELLED_EMAIL>.",
        "Pay to GB82 WEST 1234 5698 7654 32, please": "Pay to <IBAN>, please",
        "é a@b.example +4111111111119 at 1.2.3.4": "é <EMAIL> <PHONE> at <IP>",
        "Version 2.0 came out at 12:30:45 in 2019.": None,
    }
    actual = rows(pii.redact(corpus(list(expected)), detector), "text", "redacted_text")

    assert dict(actual) == {
        text: redacted or text for text, redacted in expected.items()
    }


def test_detector_precision_and_recall_on_held_out_sentences(spark, detector):
    holdout_df = generate_synthetic_examples(
        spark, per_family=40, seed=99
    ).withColumnRenamed("spans", "truth")
    confusion = Counter(
        rows(pii.redact(holdout_df, detector), "size(truth) > 0", "size(spans) > 0")
    )
    true_positives = confusion[True, True]

    assert true_positives / (true_positives + confusion[False, True]) > 0.95
    assert true_positives / (true_positives + confusion[True, False]) > 0.95


def test_handles_edge_case_rows_and_long_character_runs(frame, detector):
    many_emails = "é a@b.example " * 20_000
    long_runs = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + "-" * 200_000,
    ]
    texts = [None, "", many_emails, many_emails, "a@b" + ".c" * 100_000, *long_runs]
    documents_df = frame(
        "text string, spans int, kind int", *((text, 1, 2) for text in texts)
    )
    result_df = pii.redact(documents_df, detector).selectExpr(
        "size(spans)", "redacted_text", "kind"
    )

    assert result_df.collect() == [
        (0, None, 2),
        (0, "", 2),
        *[(20_000, "é <EMAIL> " * 20_000, 2)] * 2,
        (1, "<EMAIL>", 2),
        *((0, text, 2) for text in long_runs),
    ]


def test_empty_input_returns_no_rows_and_empty_training_set_raises(
    spark, corpus, detector
):
    assert rows(pii.redact(corpus([]), detector)) == []
    with pytest.raises(ValueError, match="no candidate"):
        pii.fit_detector(generate_synthetic_examples(spark, per_family=0))


def test_boosted_trees_learn_an_interaction_and_are_calibrated(frame):
    rng = np.random.default_rng(8)
    features = rng.integers(0, 10, (6_000, 3))
    true_probs = np.where((features[:, 0] > 3) ^ (features[:, 1] > 6), 0.9, 0.2)
    labels = rng.random(len(true_probs)) < true_probs
    model = BoostedTrees.fit(features[:4_000], labels[:4_000], count=15, depth=2)
    model = model.calibrated(features[4_000:], labels[4_000:])
    features_df = frame("features array<int>", *zip(features[:50].tolist()))
    spark_probs = [
        row[0]
        for row in features_df.select(model.probability(F.col("features"))).collect()
    ]

    assert np.abs(model.predict(features) - true_probs).mean() < 0.03
    assert spark_probs == pytest.approx(model.predict(features[:50]))

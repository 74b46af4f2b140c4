"""Test that source mixing is deterministic and respects source weights and repeat caps."""

import math
import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crossfoot.llm import mixing, queries
from crossfoot.llm.mixing import (
    named_weights,
    plan_mixture,
    round_robin_weights,
    with_word_counts,
)
from tests.support import final_plan, rows, read_table_rows

DOCUMENT_SIZE_SCHEMA = "doc_id long, source string, size long"


def reference_targets(sizes, volume, max_repeats, weight_cycle=(3, 1, 2)):
    """Compute source targets by iteratively redistributing the excess, using exact fractions."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {
        name: weight_cycle[i % len(weight_cycle)] for i, name in enumerate(names)
    }
    targets = dict.fromkeys(names, Fraction(0))
    excess = Fraction(volume) * sum(sizes.values())
    while excess and weights:
        for name, weight in weights.items():
            targets[name] += excess * weight / sum(weights.values())
        over_cap = [
            name for name in weights if targets[name] > max_repeats * sizes[name]
        ]
        excess = sum(targets[name] - max_repeats * sizes[name] for name in over_cap)
        for name in over_cap:
            targets[name] = max_repeats * sizes[name]
            del weights[name]
    return {name: float(target) for name, target in targets.items()}


def test_sample_mixture_approximates_targets(spark, data_dir):
    documents = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    word_counts = {
        doc_id: len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        for doc_id, row in documents.items()
    }
    sizes, sampled_sizes = Counter(), Counter()
    for doc_id, row in documents.items():
        sizes[row["source"]] += word_counts[doc_id]
    targets = reference_targets(sizes, 1.5, 2)
    result = queries.source_mixture(spark, data_dir).collect()

    assert sorted(row.doc_id for row in result) == sorted(documents)
    for row in result:
        rate = targets[row.source] / sizes[row.source]
        assert (row.size, row.source_size) == (
            word_counts[row.doc_id],
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


@pytest.mark.parametrize("volume", [0.5, 1.9, 3])
def test_redistributes_excess_until_no_source_exceeds_cap(frame, volume):
    names = ["a", "B", "é", "￿", "\U0001f600", "", None, "z"]
    sizes = {name: 3**power for power, name in enumerate(names)} | {"void": 0}
    documents_df = frame(
        DOCUMENT_SIZE_SCHEMA,
        *((doc_id, *entry) for doc_id, entry in enumerate(sizes.items())),
    )
    sources_df = plan_mixture(
        documents_df, round_robin_weights([3, 1, 2]), volume, 2, [0]
    ).sources.frame

    assert dict(rows(sources_df, "source", "target")) == pytest.approx(
        reference_targets(sizes, volume, 2)
    )


def test_fractional_rate_is_probability_of_extra_copy(spark):
    documents_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "1L size"
    )
    weights = named_weights({"0": 9, "1": 1})
    mixture_a, mixture_b = (
        plan_mixture(documents_df, weights, 1.25, seeds=[seed]) for seed in (0, 1)
    )
    copy_counts = (
        mixture_a.allot(documents_df).groupBy("source", "copies").count().collect()
    )
    expected = {("0", 2): 15_000, ("0", 3): 5_000, ("1", 0): 15_000, ("1", 1): 5_000}
    mixed_rows = rows(mixture_a.mix(documents_df), "doc_id", "copy")

    assert {row[:2]: row[2] for row in copy_counts} == pytest.approx(expected, abs=250)
    assert (
        len(mixed_rows)
        == len(set(mixed_rows))
        == sum(row.copies * row[2] for row in copy_counts)
    )
    assert mixed_rows != rows(mixture_b.mix(documents_df), "doc_id", "copy")


def test_skewed_mixture_is_independent_of_partitioning_and_join_strategy(
    frame, request, monkeypatch
):
    rng = random.Random(3)
    names = ["hot", None, *map(str, range(300))]
    sources = rng.choices(names, [150, 30, *[1] * 300], k=2_000)
    documents_df = frame(
        DOCUMENT_SIZE_SCHEMA,
        *((doc_id, name, rng.randrange(99)) for doc_id, name in enumerate(sources)),
    )

    def mix_sources(df):
        return plan_mixture(df, round_robin_weights([3, 1, 2]), 1.5, 2).mix(df)

    broadcast_result_df = mix_sources(documents_df)
    assert "hashpartitioning" not in final_plan(broadcast_result_df)
    request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(mixing, "MAX_HOT_SOURCES", 20)
    assert rows(mix_sources(documents_df.repartition(7))) == rows(broadcast_result_df)


def test_mixes_edge_case_rows_and_preserves_columns(frame):
    input_df = frame(
        "doc_id long, source string, text string, size string, copy int, rate int, _of_source int",
        (1, None, "a\tb c\n", "x", 7, 8, 9),
        (1, None, "a\tb c\n", "x", 7, 8, 9),
        (None, "long", "word " * 200_000, "x", 7, 8, 9),
        (3, "long", None, "x", 7, 8, 9),
        (4, "void", "", "x", 7, 8, 9),
        (5, "unweighed", "a", "x", 7, 8, 9),
    )
    documents_df = with_word_counts(input_df)
    mixture = plan_mixture(
        documents_df, named_weights({None: 1, "long": 1, "void": 1}), 9, 2
    )
    unknown_source_df = documents_df.withColumn("source", F.lit("new"))

    assert Counter(
        rows(mixture.mix(documents_df), "doc_id", "size", "copy", "rate")
    ) == {
        **{(1, 2, copy, 8): 2 for copy in (0, 1)},
        **{
            (doc_id, size, copy, 8): 1
            for doc_id, size in [(None, 200_000), (3, 0)]
            for copy in (0, 1)
        },
    }
    assert set(rows(mixture.allot(unknown_source_df), "copies")) == {(0,)}


def test_empty_input_returns_no_rows_and_negative_weight_raises(frame):
    empty_df = frame(DOCUMENT_SIZE_SCHEMA)

    assert not rows(plan_mixture(empty_df, round_robin_weights([1])).mix(empty_df))
    with pytest.raises(ValueError, match="negative"):
        plan_mixture(frame(DOCUMENT_SIZE_SCHEMA, (1, "a", 1)), named_weights({"a": -1}))

"""Test text metrics against a Python reference, and the rule cascade's ordering and results."""

import random

from pyspark.sql import functions as F

from crossfoot.llm import queries, text_measures
from crossfoot.llm.quality_rules import (
    RULES,
    Rule,
    RuleProfile,
    apply_cascade,
    order_by_rejection_rate,
    plan_cascade,
)
from tests.llm import plain
from tests.support import final_plan, sort_rows, rows, read_table_rows, values

REPORT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_sample_results_match_reference_metrics_and_labels(
    spark, data_dir, sample_texts
):
    result_df = queries.rule_verdicts(spark, data_dir)
    actual = {row.doc_id: row for row in result_df.collect()}

    assert sort_rows(row[:6] for row in actual.values()) == sort_rows(
        (doc_id, *plain.text_metrics(text)) for doc_id, text in sample_texts.items()
    )
    for label in read_table_rows(data_dir, "labels"):
        row = actual[label["doc_id"]]
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (label["quality"] == 1 and not row.base_failed)
    plan = final_plan(result_df)
    assert "Python" not in plan and "Exchange" not in plan


def test_edge_case_metrics_match_reference(frame):
    rng = random.Random(9)
    texts = ["".join(rng.choices("ab #é😀\n\r\t\x0b\xa0  ", k=n)) for n in range(200)]
    texts += [None, "", "a a a a", "a a a a", " ".join(plain.prose(rng, 150_000, 60))]
    documents_df = frame(
        "text string, kept int, words int", *((text, 1, 2) for text in texts)
    )
    result_df = apply_cascade(documents_df, plan_cascade(documents_df), REPORT_COLUMNS)

    assert result_df.select(*REPORT_COLUMNS, "words").collect() == [
        (*plain.text_metrics(text), 2) for text in texts
    ]


def test_hash_collisions_are_not_counted_as_repeats(corpus, monkeypatch):
    monkeypatch.setattr(text_measures.F, "xxhash64", lambda *_: F.lit(1).cast("long"))
    result_df = apply_cascade(corpus(["a b c d e f a b c"]), [], ["n_repeat_words"])

    assert values(result_df, "n_repeat_words") == [6]


def test_each_rule_rejects_its_target_quality_issue(corpus):
    words = [f"word{n}" for n in range(60)]
    texts_by_rule = {
        None: " ".join(words) + "#" * 6,
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words * 2),
        "repeated_lines": " ".join(words)
        + "".join(f"\n{word}" for word in "abcacbbac"),
        "symbols": " ".join(words) + "#" * 7,
        "shouting": " ".join(words).upper(),
        "few_letters": " ".join(words + list(map(str, range(100, 116)))),
        "short_words": " ".join(chr(0x4E00 + n) for n in range(60)),
        "long_words": " ".join(word * 4 for word in words),
        "bullet_list": "".join(f"- {' '.join(words[n::6])}\n" for n in range(6)),
        "teasers": "".join(f"{' '.join(words[n::6])}...\n" for n in range(6)),
        "placeholder": " ".join(words) + " Lorem Ipsum",
    }
    documents_df = corpus(list(texts_by_rule.values()))

    assert values(apply_cascade(documents_df, RULES), "rejected_by") == list(
        texts_by_rule
    )
    assert values(apply_cascade(documents_df, RULES[::-1]), "rejected_by") == list(
        texts_by_rule
    )


def test_cascade_short_circuits_after_first_rejection(corpus):
    raising_rule = Rule(
        "never", lambda document: F.raise_error(document.text).cast("boolean")
    )

    assert values(
        apply_cascade(corpus(["short"]), [RULES[0], raising_rule]), "kept"
    ) == [False]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    profiles = [
        RuleProfile(Rule(name, bool), frozenset(rejected), cost)
        for name, rejected, cost in [
            ("idle", [], 9),
            ("slow", range(10), 100),
            ("shadowed", [0, 1, 2], 4),
            ("quick", [0, 1, 2, 3], 4),
        ]
    ]

    assert [rule.name for rule in order_by_rejection_rate(profiles)] == [
        "quick",
        "slow",
        "shadowed",
        "idle",
    ]


def test_profiling_orders_equally_selective_rules_by_cost(corpus):
    costly_rule = Rule("costly", lambda document: document["n_repeat_words"] > 0)
    cheap_rule = Rule("cheap", lambda document: document["n_words"] > 0)

    assert plan_cascade(corpus(["a b c " * 5_000] * 20), [costly_rule, cheap_rule]) == [
        cheap_rule,
        costly_rule,
    ]


def test_empty_input_returns_no_rows(corpus):
    assert (
        rows(apply_cascade(corpus([]), plan_cascade(corpus([])), REPORT_COLUMNS)) == []
    )

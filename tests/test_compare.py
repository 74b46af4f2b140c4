import random
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from crossfoot import (
    Comparison,
    MissingColumnsError,
    case_summary,
    metric_summary,
    reconcile,
)
from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.operators.compare import align, key_verdicts, wide_details
from crossfoot.operators.summaries import get_worst_keys
from tests.support import final_plan, sort_rows, rows

KEY_COMPARISON = Comparison(["key"], ["value"], tolerance="0.01")
SIDE_SCHEMA = "key string, value string"
ABSENT = "absent"

# Each case is (source, target, diff, passed, diff_rate, is_exception).
VERDICT_CASES = [
    ("5", "5", 0.0, True, 0.0, False),
    ("1.01", "1", 0.01, True, 0.01, True),
    ("1000000.01", "1000000", 0.01, True, 1e-8, False),
    ("1.010000000001", "1", 0.010000000001, False, 0.010000000001, True),
    ("1001", "1000", 1.0, False, 0.001, False),
    ("30", "-10", 40.0, False, 4.0, True),
    ("4", "0", 4.0, False, 1.0, True),
    ("0", "0", 0.0, True, None, False),
    (None, "n/a", None, True, None, False),
    (None, "0", None, False, None, False),
    (None, "5", None, False, 1.0, True),
    ("5", None, None, False, 1.0, True),
    ("5", ABSENT, None, False, 1.0, True),
    (ABSENT, "0", None, False, None, False),
    (None, ABSENT, None, False, None, False),
]


def test_verdicts_at_threshold_boundaries(frame):
    source, target = (
        frame(
            SIDE_SCHEMA,
            *(
                (str(n), row[side])
                for n, row in enumerate(VERDICT_CASES)
                if row[side] != ABSENT
            ),
        )
        for side in (0, 1)
    )
    details = cast_amounts_to_double(reconcile(source, target, KEY_COMPARISON))

    assert rows(
        details, "key", "diff", "passed", "diff_rate", "is_exception"
    ) == sort_rows((str(n), *row[2:]) for n, row in enumerate(VERDICT_CASES))


def test_keys_match_as_untrimmed_strings_with_null_safe_equality(frame):
    source = frame(
        SIDE_SCHEMA, ("101", "10"), ("101", "5"), (" 101", "1"), (None, "2"), ("", "3")
    )
    target = frame(
        "id bigint, cost decimal(18,2)", (101, Decimal(15)), (None, Decimal(2))
    )
    details = reconcile(source, target, Comparison({"key": "id"}, {"value": "cost"}))

    assert rows(details, "key", "presence", "passed") == [
        (None, "both", True),
        ("", "source_only", False),
        (" 101", "source_only", False),
        ("101", "both", True),
    ]


@pytest.mark.parametrize("metric_count", [2, 6])
def test_sums_match_python_reference_for_narrow_and_wide_comparisons(
    frame, metric_count
):
    rng = random.Random(metric_count)
    metrics = [f"m.{n}" for n in range(metric_count)]
    valid_numbers = {
        " 1.5 ": "1.5",
        "+2": "2",
        "15e-2": "0.15",
        "-0.07": "-0.07",
        ".5": "0.5",
    }
    texts = [*valid_numbers, None, "", "--", "12%", "1,000", "NaN"]
    sides = [
        [(rng.choice(keys), *rng.choices(texts, k=metric_count)) for _ in range(60)]
        for keys in ([None, "", *"abcdefgh"], [None, *"efghijk"])
    ]
    expected = defaultdict(lambda: [None, None])
    for side, records in enumerate(sides):
        for key, *metric_values in records:
            for metric, text in zip(metrics, metric_values):
                sums = expected[key, metric]
                if text in valid_numbers:
                    sums[side] = (sums[side] or 0) + Decimal(valid_numbers[text])
    schema = ", ".join(f"`{name}` string" for name in ["the.key", *metrics])
    source, target = (frame(schema, *records).repartition(3) for records in sides)
    details = reconcile(source, target, Comparison(["the.key"], metrics))

    actual = rows(details, "`the.key`", "metric", "source_value", "target_value")
    assert {(key, metric): sums for key, metric, *sums in actual} == expected


def test_error_lists_all_missing_columns(frame):
    df = frame(SIDE_SCHEMA, ("a", "1"))
    comparison = Comparison({"key": "shop", "day": "day"}, {"value": "cost"})

    with pytest.raises(
        MissingColumnsError, match="source lacks day; .* lacks shop, day, cost"
    ):
        reconcile(df, df, comparison)


def test_accepts_empty_source_with_missing_columns(spark, frame):
    target = frame(SIDE_SCHEMA, ("a", "1"))
    for source in (spark.range(0).select(), frame("other int")):
        details = reconcile(source, target, KEY_COMPARISON)
        assert rows(details, "presence", "diff", "passed") == [
            ("target_only", None, False)
        ]


@pytest.mark.parametrize("wrong", [{"keys": (), "metrics": ()}, {"tolerance": -1}])
def test_invalid_comparisons_are_rejected(wrong):
    with pytest.raises(ValueError):
        replace(KEY_COMPARISON, **wrong)


def test_metric_grain_resolves_by_source_name_then_target_name():
    comparison = Comparison(
        keys=["shop"],
        metrics={"a": "x", "b": "y", "c": "z", "d": "w"},
        metric_keys={"a": ["sku"], "x": ["depot"], "y": ["depot"], "w": ["sku"]},
    )

    assert [
        (list(part.keys), list(part.metrics)) for part in comparison.by_grain()
    ] == [
        (["sku"], ["a", "d"]),
        (["depot"], ["b"]),
        (["shop"], ["c"]),
    ]


def test_mixed_grains_leave_unused_keys_null_and_count_key_metric_pairs(frame):
    schema = "asin string, sku string, units int, stock int"
    source = frame(schema, ("p", "s1", 1, 5), ("p", "s2", 2, 7))
    target = frame(schema, ("p", "s1", 3, 5), ("p", "s2", 0, 8), ("q", "s3", 9, 9))
    single_grain = Comparison(["asin"], ["units", "stock"], scope=["asin"])
    mixed_grain = replace(single_grain, metric_keys={"stock": ["sku"]})

    assert rows(
        reconcile(source, target, mixed_grain), "asin", "sku", "metric", "passed"
    ) == [
        (None, "s1", "stock", True),
        (None, "s2", "stock", False),
        ("p", None, "units", True),
    ]
    assert rows(case_summary(source, target, mixed_grain)) == [
        ("key_metric", 3, 1, 0, 0, False)
    ]
    assert rows(case_summary(source, target, single_grain)) == [
        ("key", 1, 1, 0, 0, False)
    ]


def test_scope_compares_trimmed_keys_and_never_matches_blanks(frame):
    source = frame(SIDE_SCHEMA, ("a\t", "1"), (" ", "1"), (None, "1"))
    target = frame(SIDE_SCHEMA, ("a", "1"), ("b", "1"), (" ", "1"), (None, "1"))
    details = reconcile(source, target, replace(KEY_COMPARISON, scope=["key"]))

    assert rows(details, "key", "presence") == [
        (None, "source_only"),
        (" ", "source_only"),
        ("a", "target_only"),
        ("a\t", "source_only"),
    ]


def test_keys_only_and_totals_only_comparisons(frame):
    source = frame(SIDE_SCHEMA, ("a", "1"), ("a", "1"), ("b", "2"))
    target = frame(SIDE_SCHEMA, ("a", "4"))
    keys_only = Comparison(["key"])

    assert rows(key_verdicts(align(source, target, keys_only), keys_only)) == [
        ("a", "both", True),
        ("b", "source_only", False),
    ]
    assert rows(reconcile(source, target, Comparison(metrics=["value"])), "passed") == [
        (True,)
    ]


def test_wide_row_fails_if_any_metric_fails(frame):
    schema = "key string, a int, b int"
    comparison = Comparison(["key"], ["a", "b"])
    aligned = align(frame(schema, ("k", 1, 2)), frame(schema, ("k", 1, 5)), comparison)

    assert rows(wide_details(aligned, comparison)) == [
        ("k", 1, 1, 0, True, 2, 5, 3, False, "fail")
    ]


def test_empty_comparison_passes_with_zero_counts(frame):
    empty_df = frame(SIDE_SCHEMA)

    summary = metric_summary(
        reconcile(empty_df, empty_df, KEY_COMPARISON), KEY_COMPARISON
    )
    assert rows(summary) == [("value", "value", 0, 0, 0, 0, 0, True)]
    assert rows(case_summary(empty_df, empty_df, KEY_COMPARISON)) == [
        ("key", 0, 0, 0, 0, True)
    ]


def test_worst_keys_sort_by_diff_rate_descending_with_nulls_last(frame):
    source = frame(
        SIDE_SCHEMA,
        ("101", "10"),
        ("102", "9"),
        ("103", "4"),
        ("100", "0"),
        (None, "2"),
    )
    target = frame(SIDE_SCHEMA, ("101", "5"), ("102", "8"), ("103", "0"), ("100", "0"))
    worst_keys = get_worst_keys(reconcile(source, target, KEY_COMPARISON), ["key"], 10)

    assert [key for _, key in rows(worst_keys, "place", "key")] == [
        "101",
        "103",
        None,
        "102",
        "100",
    ]


@pytest.mark.parametrize(("metric_count", "shuffles"), [(1, 1), (9, 2)])
def test_no_row_is_shuffled_twice(spark, metric_count, shuffles):
    metrics = [f"m{n}" for n in range(metric_count)]
    source, target = (
        spark.range(size).selectExpr(
            "id AS key", *(f"id AS {name}" for name in metrics)
        )
        for size in (10, 12)
    )
    plan = final_plan(reconcile(source, target, Comparison(["key"], metrics)))

    assert plan.count("Exchange hashpartitioning") == shuffles
    assert "partial_sum" in plan

"""Check sums and verdicts against arbitrary-precision decimal arithmetic at any magnitude."""

import random
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from crossfoot import Case, Comparison, reconcile, run_case
from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.operators.compare import align, sum_to_grain, wide_details
from crossfoot.streaming.live_tables import open_discrepancies
from tests.support import final_plan, rows

SIDE_SCHEMA = "key string, value string"
KEY_COMPARISON = Comparison(["key"], ["value"], "0.01")
RESULT_COLUMNS = (
    "source_value",
    "target_value",
    "diff",
    "passed",
    "diff_rate",
    "is_exception",
)
INFINITY = float("inf")
# Each example is (source values, target values, expected RESULT_COLUMNS values).
EXAMPLES = [
    (["1e30", "-9e20"], ["0"], (1e30 - 9e20, 0, 1e30 - 9e20, False, 1, True)),
    (["1e20"], ["1e20"], (1e20, 1e20, 0, True, 0, False)),
    (["4e-13"] * 10, ["4e-12"], (4e-12, 4e-12, 0, True, 0, False)),
    (["1e20"] * 30, ["3e21", ".02"], (3e21, 3e21, 0.02, False, 0.02 / 3e21, False)),
    (["9e19", "9e19"], ["-18e19"], (18e19, -18e19, 36e19, False, 2, True)),
    (["1e30", "0.01", "-1e30"], ["0e50"], (0.01, 0, 0.01, True, 1, True)),
    (["1e-400", "2", "junk"], [" +2. "], (2, 2, 0, True, 0, False)),
    (["1001e400"], ["1e403"], (INFINITY, INFINITY, INFINITY, False, 0.001, False)),
    (
        ["1001e400", "1e-9"],
        ["1e403"],
        (INFINITY, INFINITY, INFINITY, False, 0.001, True),
    ),
    (["9" * 5_000, "1", "-1e5000"], ["0"], (0, 0, 0, True, None, False)),
    (["1e" + "9" * 40, "7", "-1e" + "9" * 40], ["7"], (7, 7, 0, True, 0, False)),
    (["4e-13"], [None], (4e-13, None, None, False, 1, True)),
    ([], ["-1e25"], (None, -1e25, None, False, 1, True)),
]


def example_sides(frame):
    def build_side(index):
        records = (
            (f"{n:02}", value)
            for n, example in enumerate(EXAMPLES)
            for value in example[index]
        )
        return frame(SIDE_SCHEMA, *records)

    return build_side(0), build_side(1)


def assert_results(details, expected):
    actual = sorted(
        cast_amounts_to_double(details).select("key", *RESULT_COLUMNS).collect()
    )
    assert len(actual) == len(expected)
    for (key, *actual_values), expected_values in zip(actual, expected):
        approx_values = [
            value and pytest.approx(float(value), rel=1e-14, abs=0)
            for value in expected_values
        ]
        assert [value and float(value) for value in actual_values] == approx_values, key


def exact_results(source_values, target_values):
    with localcontext(prec=2_000, rounding=ROUND_HALF_UP):
        source, target = (
            sum(map(Decimal, values)) for values in (source_values, target_values)
        )
        diff = abs(source - target).quantize(Decimal("1e-12"))
        rate = diff / abs(target) if target else 1 if source else None
        verdicts = (
            diff <= Decimal("0.01"),
            rate and float(rate),
            (rate or 0) > Decimal("0.001"),
        )
        return float(source), float(target), float(diff), *verdicts


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_extreme_values_are_summed_and_compared_exactly(
    frame, settings, generated_code, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})

    assert_results(
        reconcile(*example_sides(frame), KEY_COMPARISON),
        [expected for *_, expected in EXAMPLES],
    )


def test_random_values_match_decimal_arithmetic_with_many_metrics(frame):
    rng = random.Random(5)
    values_by_key = defaultdict(lambda: ([], []))

    def generate_number():
        digits = str(rng.randrange(10 ** rng.randrange(1, 45)))
        decimal_pos = rng.randrange(len(digits) + 1)
        exponent = rng.choice(
            ["", "", f"e{rng.randrange(-9, 9)}", f"E{rng.randrange(-99, 99):+}"]
        )
        return f"{rng.choice('+- ')}{digits[:decimal_pos]}.{digits[decimal_pos:]}{exponent}"

    for key in map("{:03}".format, range(400)):
        shared_values = [generate_number() for _ in range(rng.randrange(1, 5))]
        for side_values in values_by_key[key]:
            side_values += [
                *shared_values,
                rng.choice(
                    ["0", "0.01", "0.0100000000005", "5e-13", generate_number()]
                ),
            ]
    metrics = [f"m{index}" for index in range(5)]
    source, target = (
        frame(
            SIDE_SCHEMA,
            *(
                (key, value)
                for key in values_by_key
                for value in values_by_key[key][side]
            ),
        ).selectExpr(
            "key", "'1e50' AS m0", "1 AS m1", "value AS m2", "NULL AS m3", "value AS m4"
        )
        for side in (0, 1)
    )
    details = reconcile(
        source, target.repartition(5), Comparison(["key"], metrics, "0.01")
    )

    assert_results(
        details.filter("metric = 'm2'"),
        [exact_results(*sides) for sides in values_by_key.values()],
    )


def test_typed_columns_do_not_overflow_or_lose_precision(frame):
    row = ("k", 2**63 - 1, Decimal("9" * 38), Decimal("0." + "0" * 12 + "4"), 1e300)
    df = frame(
        "key string, a bigint, b decimal(38,0), c decimal(38,30), d double", *[row] * 10
    )
    comparison = Comparison(["key"], ["a", "b", "c", "d"])
    details = wide_details(align(df, df, comparison), comparison)

    actual = rows(details, "a_source", "b_source", "c_target", "d_target", "row_status")
    assert actual == [(10 * 2.0**63, 1e39, 4e-12, 1e301, "pass")]
    assert rows(sum_to_grain(df, {"key": "key"}, ["a", "c"]), "rows", "sums") == [
        (10, [10 * (2**63 - 1), Decimal("4e-12")])
    ]


def test_each_side_is_scanned_once_and_only_overflow_keys_are_reshuffled(spark, folder):
    input_df = spark.range(100).selectExpr(
        "string(id) AS key", "IF(id = 7, '1e30', '1') AS value"
    )
    input_df.write.parquet(f"{folder}/cells")
    parquet_df = spark.read.parquet(f"{folder}/cells")
    plan = final_plan(reconcile(parquet_df, parquet_df, KEY_COMPARISON))

    assert plan.count("FileScan") == 2 and "Python" not in plan
    assert len(re.findall(r"- Exchange ", plan)) == 2 and "ReusedExchange" in plan


def test_eager_comparison_is_exact_for_extreme_values(frame):
    details = reconcile(*example_sides(frame), KEY_COMPARISON, eager=True)

    assert_results(details, [expected for *_, expected in EXAMPLES])


def test_eager_comparison_detects_overflow_in_target_only_key(frame):
    source = frame(SIDE_SCHEMA, ("a", "1"))
    target = frame(SIDE_SCHEMA, ("a", "1"), ("b", "1e30"))

    assert_results(
        reconcile(source, target, KEY_COMPARISON, eager=True),
        [(1, 1, 0, True, 0, False), (None, 1e30, None, False, 1, True)],
    )


def test_in_range_values_are_compared_in_one_scan_of_materialized_sums(frame):
    source = frame(SIDE_SCHEMA, ("a", "1.5"), ("a", "junk"), (None, "2"))
    details = reconcile(
        source,
        frame(SIDE_SCHEMA, ("a", "1.51"), ("b", "3")),
        KEY_COMPARISON,
        eager=True,
    )
    plan = final_plan(details)

    assert rows(details, "key", "passed") == [(None, False), ("a", True), ("b", False)]
    assert (
        plan.count("Scan") == 1 and "Exchange" not in plan and "Aggregate" not in plan
    )


def test_eager_comparison_of_empty_inputs_returns_only_grand_totals(frame):
    empty_df = frame(SIDE_SCHEMA)
    totals_only = Comparison(metrics=["value"])

    assert rows(reconcile(empty_df, empty_df, KEY_COMPARISON, eager=True)) == []
    assert rows(
        reconcile(empty_df, empty_df, totals_only, eager=True), "source_value", "passed"
    ) == [(None, True)]


def test_run_case_reports_extreme_sums_without_double_counting_rows(frame, folder):
    source, target = example_sides(frame)
    case = Case(
        "wide", "feed", "table", lambda _: source, lambda _: target, KEY_COMPARISON
    )
    result = run_case(case, {}, folder)

    assert_results(result.reports, [expected for *_, expected in EXAMPLES])
    assert tuple(result.counts) == (*[source.count()] * 3, target.count(), 0)
    assert result.non_null == {"value": source.count()}


def test_streaming_state_retains_unchanged_digit_groups_across_batches(
    spark, frame, folder
):
    def process_batch(**values_by_side):
        for side, values in values_by_side.items():
            batch_df = frame(SIDE_SCHEMA, *(("k", value) for value in values))
            batch_df.write.mode("append").parquet(f"{folder}/{side}")
        streams = (
            spark.readStream.schema(SIDE_SCHEMA).parquet(f"{folder}/{n}")
            for n in ("source", "target")
        )
        discrepancies = open_discrepancies(
            *streams, KEY_COMPARISON, f"{folder}/live"
        ).wait()
        return rows(cast_amounts_to_double(discrepancies), "source_value", "diff")

    assert process_batch(source=["1e30", "5"], target=["0"]) == [(1e30, 1e30)]
    assert process_batch(target=["5"]) == [(1e30, 1e30)]
    assert process_batch(target=["1e30"]) == []

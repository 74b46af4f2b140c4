import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from crossfoot import Comparison, reconcile
from crossfoot.analysis import discrepancies, fits, keys, search, warehouse
from crossfoot.jobs import comparisons, diagnostics
from tests.support import rows, expected_rows

CENT = Decimal("0.01")
SIDE_SCHEMA = "item string, month string, value string"
MONTHLY_COMPARISON = Comparison(["item", "month"], ["value"], CENT)
SLICE_KINDS = {"metric": "metric", "month": "report_month", "msku": "msku"}


@pytest.fixture
def gaps(frame):
    """Return a factory for reconciliation details with given source-minus-target differences."""

    def build_details(*diff_rows):
        target_df = frame(
            SIDE_SCHEMA, *((item, month, "0") for item, month, _ in diff_rows)
        )
        return reconcile(frame(SIDE_SCHEMA, *diff_rows), target_df, MONTHLY_COMPARISON)

    return build_details


@pytest.fixture(scope="module")
def profit_checks(duck):
    return expected_rows(duck, comparisons.table_reconciliation)


def test_failure_streak_spans_year_boundary_and_ends_at_pass_or_missing_month(gaps):
    diff_by_month = {"2025-12": "1", "2026-01": "-2", "2026-02": "0"}
    diff_by_month |= dict.fromkeys(["2026-03", "2026/4", "2026-05"], "1")
    details_df = gaps(*((None, month, diff) for month, diff in diff_by_month.items()))

    streaks_df = discrepancies.find_failure_streaks(details_df, ["item"], "month")
    assert rows(streaks_df) == [(None, "2025-12", "2026-01", 2, 3)]


def test_boundary_shifts_require_offsetting_differences_in_consecutive_months(gaps):
    details_df = gaps(
        *(
            ("chain", f"2026-0{month}", diff)
            for month, diff in ((4, "5"), (5, "-5.01"), (6, "5"))
        ),
        *(
            ("edge", f"2026-0{month}", diff)
            for month, diff in ((4, "1.01"), (5, "-1"), (6, "1"))
        ),
        *(
            ("apart", f"2026-0{month}", diff)
            for month, diff in ((4, "5"), (5, "0"), (6, "-5"))
        ),
    )
    shifts_df = discrepancies.find_boundary_shifts(details_df, ["item"], "month", CENT)

    expected = [("chain", "2026-04"), ("chain", "2026-05"), ("edge", "2026-04")]
    assert rows(shifts_df, "item", "month") == expected


def test_pareto_contributors_stop_when_cumulative_share_equals_threshold(gaps):
    amounts = {"a": "0.7", "b": "-0.1", "c": "0.1", None: "0.1", "tiny": "0.01"}
    details_df = gaps(*((item, None, diff) for item, diff in amounts.items()))
    pareto_df = discrepancies.find_pareto_contributors(
        details_df, "month", ["item"], CENT
    )

    assert rows(pareto_df, "place", "item", "cumulative_share") == [
        (1, "a", 0.7),
        (2, "b", 0.8),
    ]


def test_classifies_each_failure_cause(frame):
    examples = {
        "source_only": (["1"], []),
        "target_only": ([], ["1"]),
        "null_value": (["n/a"], ["1"]),
        "rounding": (["1.05"], ["1"]),
        "sign_flip": (["-7"], ["7"]),
        "unit_scale": (["7"], ["700"]),
        "repeated_source": (["7", "7", "7"], ["7"]),
        "repeated_load": (["9"], ["7", "7", "2"]),
        "unexplained": (["9"], ["7"]),
    }
    source_df, target_df = (
        frame(
            SIDE_SCHEMA,
            *(
                (cause, None, text)
                for cause, pair in examples.items()
                for text in pair[i]
            ),
        )
        for i in (0, 1)
    )
    details_df = reconcile(source_df, target_df, MONTHLY_COMPARISON)
    classified_df = discrepancies.classify_failure_causes(
        details_df, target_df, MONTHLY_COMPARISON
    )

    assert dict(rows(classified_df, "item", "cause")) == {
        cause: cause for cause in examples
    }


def test_fingerprints_ignore_order_and_formatting_but_not_nulls(frame):
    blocks = {
        "plain": [("a", "3"), ("b", None)],
        "same": [("b", "--"), ("a", "1.00"), ("a", "2e0")],
        "zero": [("a", "3"), ("b", "0")],
        "swapped": [("b", "3"), ("a", None)],
        "null item": [(None, "3")],
        "empty item": [("", "3")],
    }
    records = [
        (item, block, text)
        for block, entries in blocks.items()
        for item, text in entries
    ]
    result_df = keys.compute_fingerprints(
        frame(SIDE_SCHEMA, *records), ["month"], "item", ["value"]
    )
    fingerprints = dict(rows(result_df, "block.month", "fingerprint"))

    assert fingerprints["plain"] == fingerprints["same"]
    assert len(set(fingerprints.values())) == len(blocks) - 1


def test_fingerprint_statuses_match_row_level_comparison(
    spark, data_dir, profit_checks
):
    contents = defaultdict(lambda: (set(), set()))
    for check in profit_checks:
        if check["metric"] == "total_sales_quantity":
            source, target = contents[check["sid"], check["report_month"]]
            if check["presence"] != "target_only":
                source.add((check["msku"], check["source_value"]))
            if check["presence"] != "source_only":
                target.add((check["msku"], check["target_value"]))
    actual = diagnostics.fingerprint_comparison(spark, data_dir).collect()

    assert len(actual) == len(contents)
    for block in actual:
        source, target = contents[block.sid, block.report_month]
        match_status = "equal" if source == target else "different"
        status = (
            match_status
            if source and target
            else "source_only" if source else "target_only"
        )
        assert block[2:5] == (len(source), len(target), status)


def greedy_cover(checks, max_slices):
    checks = [check for check in checks if check["sid"] is not None]
    kinds, selected = ["shop", *SLICE_KINDS], []

    def get_slices(check):
        dimensions = enumerate(
            (check[column] for column in SLICE_KINDS.values()), start=1
        )
        slices = [
            (kind, check["sid"], value)
            for kind, value in dimensions
            if value is not None
        ]
        return [(0, check["sid"], None), *slices]

    while checks and len(selected) < max_slices:
        gains = Counter()
        for check in checks:
            gains.update(dict.fromkeys(get_slices(check), -1 if check["passed"] else 1))
        kind, sid, value = best = min(
            gains, key=lambda candidate: (-gains[candidate], candidate)
        )
        if gains[best] <= 0:
            break
        outcomes = Counter(
            check["passed"] for check in checks if best in get_slices(check)
        )
        selected.append(
            (
                len(selected) + 1,
                sid,
                kinds[kind],
                value,
                outcomes[False],
                outcomes[True],
            )
        )
        checks = [check for check in checks if best not in get_slices(check)]
    return selected


def test_failure_slices_match_greedy_reference_with_multiple_slices_per_shop(frame):
    rng = random.Random(4)
    checks = [
        dict(
            sid=sid,
            metric=metric,
            report_month=month,
            msku=msku,
            passed=rng.random() < 0.6,
        )
        for sid in ("1", "2", None)
        for metric in "abc"
        for month in ("m1", "m2", None)
        for msku in "stuvwxyz"
    ]
    schema = (
        "sid string, metric string, report_month string, msku string, passed boolean"
    )
    details_df = frame(schema, *(tuple(check.values()) for check in checks))

    assert sorted(
        rows(search.find_failure_slices(details_df, SLICE_KINDS))
    ) == greedy_cover(checks, 10)


def test_profit_failure_slices_match_greedy_reference(spark, data_dir, profit_checks):
    slices_df = diagnostics.failure_cover(spark, data_dir)

    assert sorted(rows(slices_df)) == greedy_cover(profit_checks, 10)


def test_grain_search_adds_keys_that_isolate_failures_and_skips_inconsistent_key(frame):
    schema = "shop string, campaign string, ad string, label string, spend int"
    ads = [("s", f"c{campaign}", f"a{ad}") for campaign in range(5) for ad in range(3)]
    source_df = frame(schema, *((*ad, None, 9 if ad == ads[0] else 1) for ad in ads))
    target_df = frame(schema, *((*ad, "filled", 1) for ad in ads))
    comparison = Comparison(["shop", "campaign", "ad", "label"], ["spend"])
    trials_df = search.search_grains(
        reconcile(source_df, target_df, comparison), comparison, ["shop"]
    )

    assert trials_df.count() == 1 + 3 + 2 + 1
    assert rows(
        trials_df.filter("chosen"), "level", "grain", "suspect_rows", "best"
    ) == [
        (0, "shop", 30, False),
        (1, "shop,campaign", 6, False),
        (2, "shop,campaign,ad", 2, True),
    ]


def test_best_ad_grain_flags_fewer_than_half_of_rows(spark, data_dir):
    (best,) = diagnostics.grain_search(spark, data_dir).filter("best").collect()

    assert "target_key" in best.grain and "sid" not in best.grain.split(",")
    assert best.suspect_share < 0.5


def test_stratified_sample_has_expected_size_values_and_weights(
    spark, data_dir, profit_checks
):
    sales, stratum_sizes = {}, Counter()
    for check in profit_checks:
        if check["metric"] == "total_sales_amount":
            match_status = "passed" if check["passed"] else "mismatch"
            outcome = match_status if check["presence"] == "both" else check["presence"]
            key = (check["sid"], check["msku"], check["report_month"])
            sales[key] = (outcome, check["source_value"], check["target_value"])
            stratum_sizes[check["report_month"], outcome] += 1
    sample = diagnostics.audit_sample(spark, data_dir).collect()

    assert len({row[:3] for row in sample}) == len(sample)
    assert Counter(row[2:4] for row in sample) == {
        key: min(n, 25) for key, n in stratum_sizes.items()
    }
    for row in sample:
        size = stratum_sizes[row[2:4]]
        assert row[3:] == (*sales[row[:3]], size, size / min(size, 25))


def test_stratified_sample_depends_on_seed_not_row_order(gaps):
    details_df = gaps(*((str(item), "m", "0") for item in range(100)))

    def draw_sample(df, seed):
        return rows(
            discrepancies.draw_stratified_sample(
                df, ["item", "month"], ["month"], 5, seed
            )
        )

    assert (
        draw_sample(details_df, 1)
        == draw_sample(details_df.repartition(3), 1)
        != draw_sample(details_df, 2)
    )


def test_conversion_factor_is_exact_median_ratio(frame):
    ratios_by_sid = {
        "even": [1, 2, 4, 6, 9, 100],
        "odd": [1, 1, 1, 1, 50],
        "few": [2, 2, 2, 2, 0],
    }
    records = (
        (sid, 2, 2 * ratio) for sid, ratios in ratios_by_sid.items() for ratio in ratios
    )
    details_df = frame("sid string, source_value int, target_value int", *records)

    assert rows(fits.estimate_conversion_factors(details_df)) == [
        ("even", 6, 5.0, 18.0, True),
        ("odd", 5, 1.0, 9.8, False),
    ]


def test_check_rules_returns_violation_counts_and_rows(frame):
    stock_df = frame(
        "sid bigint, total int, a int, b int",
        (1, 3, 1, 2),
        (1, 4, 1, 2),
        (2, 9, 1, 2),
        (None, 9, 1, 2),
        (1, 3, None, 2),
    )
    rules = {"stock": [warehouse.SumRule("adds_up", "total", ["a", "b"])]}
    tables = {"stock": stock_df, "empty": stock_df.limit(0)}
    result = warehouse.check_rules(
        tables, rules, frame("sid bigint", (1,), (1,), (None,))
    )

    assert rows(result.summary) == [
        ("empty", "known_shop", 0, 0, 0, 0),
        ("stock", "adds_up", 4, 1, 3, 2),
        ("stock", "known_shop", 4, 1, 1, 1),
    ]
    expected_violations = [
        ("adds_up", None),
        ("adds_up", 1),
        ("adds_up", 2),
        ("known_shop", 2),
    ]
    assert rows(result.violations["stock"], "rule_name", "sid") == expected_violations


def test_classifies_duplicate_loads_and_treats_latest_as_authoritative(frame):
    first_load = datetime(2026, 6, 2)
    second_load = datetime(2026, 6, 3)
    loads_df = frame(
        "key string, cost int, clicks int, loaded_at timestamp_ntz",
        *[(None, 5, 1, first_load)] * 3,
        ("reloaded", 5, 1, first_load),
        ("reloaded", 5, 1, second_load),
        ("moved", 7, None, first_load),
        ("moved", None, 7, second_load),
        ("single", 1, 1, first_load),
    )

    assert rows(warehouse.find_duplicate_loads(loads_df, ["key"], "cost")) == [
        (None, 3, "identical", 10),
        ("moved", 2, "restated", 7),
        ("reloaded", 2, "reloaded", 5),
    ]


def test_daily_score_exactly_at_threshold_is_not_an_anomaly(frame):
    costs = ["0.10"] * 5 + ["0.20"] * 3 + ["0.30"] * 4 + ["0.80", "0.81", "0.20"]
    records = (
        (1, date(2026, 6, 1) + timedelta(n), Decimal(cost))
        for n, cost in enumerate(costs)
    )
    daily_df = frame("sid int, report_date date, cost decimal(18,2)", *records)

    anomalies = rows(
        warehouse.detect_daily_anomalies(daily_df, "cost"),
        "total",
        "median",
        "spread",
        "score",
    )
    assert anomalies == [(0.81, 0.2, 0.1, 6.1)]

"""Check estimate error bounds against exact results and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from crossfoot.analysis import fits, sketches
from crossfoot.jobs import comparisons, estimates
from crossfoot.jobs.expected import expand_snippets
from tests.support import list_data_files, rows, expected_rows, read_table_rows


def test_key_overlap_is_within_five_percent(spark, data_dir, folder):
    keys_by_month = defaultdict(lambda: ([], []))
    date_cols = {"api_profit_rows": "start_date", "wh_settlement": "settlement_date"}
    for side, (table, date_col) in enumerate(date_cols.items()):
        for row in read_table_rows(data_dir, table):
            if None not in (row["sid"], row["msku"], row[date_col]):
                for month in (f"{row[date_col]:%Y-%m}", "all"):
                    keys_by_month[month][side].append((str(row["sid"]), row["msku"]))
    actual = estimates.approx_key_overlap(spark, data_dir, folder).collect()

    assert sorted(row.report_month for row in actual) == sorted(keys_by_month)
    for row in actual:
        source, target = keys_by_month[row.report_month]
        exact_counts = (len(set(source)), len(set(target)), len({*source, *target}))
        assert row[1:3] == (len(source), len(target))
        assert row[3:6] == pytest.approx(exact_counts, rel=0.05)
        assert row.shared_keys == max(
            row.source_keys + row.target_keys - row.union_keys, 0
        )


def test_key_overlap_is_zero_for_month_missing_from_one_side(frame):
    source, target = (
        sketches.build_key_sketches(
            frame("key int, month string", *records), ["key"], F.col("month")
        )
        for records in ([(1, "m1"), (1, "m1"), (None, "m1")], [(1, "m2")])
    )

    assert rows(sketches.estimate_key_overlap(source, target)) == [
        ("all", 2, 1, 1, 1, 1, 1),
        ("m1", 2, 0, 1, 0, 1, 0),
        ("m2", 0, 1, 0, 1, 1, 0),
    ]


def test_quantiles_are_observed_diffs_within_one_percent_rank_error(
    spark, duck, data_dir
):
    query = """
        WITH {{order_verdicts}}
        SELECT metric, list(diff::DOUBLE ORDER BY diff) FROM verdicts WHERE diff > 0.01 GROUP BY ALL
    """
    diffs_by_metric = dict(duck.sql(expand_snippets(query)).fetchall())
    actual = estimates.approx_diff_quantiles(spark, data_dir).collect()

    assert sorted(row.metric for row in actual) == sorted(diffs_by_metric)
    for row in actual:
        diffs = diffs_by_metric[row.metric]
        count = row.diff_count
        assert (count, row.max_diff) == pytest.approx((len(diffs), diffs[-1]))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = math.floor((quantile - 0.01) * count)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert pytest.approx(estimate) in diffs[max(min_rank - 1, 0) : max_rank]


def test_bloom_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, folder
):
    keys = spark.range(40_000).selectExpr(
        "if(id < 30000, 'pulled', 'other') AS scope", "id AS key"
    )
    present = keys.filter("key < 10000").withColumn("key", F.col("key").cast("string"))
    absent = sketches.KeyBloomFilter.build(present, ["scope"], "key", folder).absent(
        keys, "key"
    )
    min_key, max_key, count = absent.selectExpr(
        "min(key)", "max(key)", "count(*)"
    ).first()

    assert min_key >= 10_000 and max_key < 30_000 and count > 20_000 * 0.995
    assert sum(file.stat().st_size for file in list_data_files(folder)) < 8 * 10_000


def test_missing_ad_keys_have_full_precision_and_high_recall(spark, data_dir, folder):
    def iter_key_costs(table, date_col):
        for row in read_table_rows(data_dir, table):
            target_id = (
                row["keyword_id"]
                if row["target_id"] in (None, "")
                else row["target_id"]
            )
            if target_id is not None and row[date_col] is not None:
                yield (
                    row["report"],
                    f"{row[date_col]:%Y-%m}",
                    str(target_id),
                ), row.get("cost")

    api_keys = {key for key, _ in iter_key_costs("api_ad_rows", "start_date")}
    pulled_scopes = {key[:2] for key in api_keys}
    missing_costs = defaultdict(list)
    for key, cost in iter_key_costs("wh_ad_daily", "report_date"):
        if key[:2] in pulled_scopes and key not in api_keys:
            missing_costs[key].append(cost)
    actual = estimates.approx_missing_keys(spark, data_dir, folder).collect()

    assert len(actual) >= len(missing_costs) * 0.97 > 0
    for row in actual:
        costs = missing_costs[row[:3]]
        assert (row.row_count, row.cost or 0) == (len(costs), sum(filter(None, costs)))


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


def test_risk_model_beats_historical_shop_baseline_without_target_leakage(
    spark, duck, data_dir, folder
):
    history_by_shop = defaultdict(list)
    expected_labels = {}
    for result in expected_rows(duck, comparisons.table_reconciliation):
        if (
            result["metric"] == "total_sales_amount"
            and result["presence"] != "target_only"
        ):
            if result["report_month"] in ("2026-04", "2026-05", "2026-06"):
                history_by_shop[result["sid"]].append(not result["passed"])
            elif result["report_month"] == "2026-07":
                expected_labels[result["sid"], result["msku"]] = not result["passed"]
    scored = estimates.failure_risk_model(spark, data_dir).collect()
    labels = [row.failed for row in scored]
    baseline = [np.mean(history_by_shop.get(row.sid, 0.5)) for row in scored]

    assert (
        len(scored) == len(expected_labels)
        and {row[:2]: row.failed for row in scored} == expected_labels
    )
    risks = [row.risk for row in scored]
    assert area_under_curve(risks, labels) > area_under_curve(baseline, labels)

    before_july = F.col("settlement_date") < date(2026, 7, 1)
    for table, predicate in (
        ("api_profit_rows", F.lit(True)),
        ("wh_settlement", before_july),
    ):
        shuffled = (
            spark.read.parquet(f"{data_dir}/{table}.parquet")
            .filter(predicate)
            .repartition(3)
        )
        shuffled.write.parquet(f"{folder}/{table}.parquet")
    scored_without_labels = estimates.failure_risk_model(spark, folder).collect()
    assert {row[:3] for row in scored_without_labels} == {row[:3] for row in scored}


def test_each_shop_is_assigned_to_nearest_centroid(spark, duck, data_dir):
    failures_by_shop = defaultdict(list)
    for result in expected_rows(duck, comparisons.wide_details):
        failure_flags = [
            not passed for name, passed in result.items() if name.endswith("_passed")
        ]
        failures_by_shop[result["sid"]].append(failure_flags)
    expected = {
        sid: tuple(np.mean(failure_flags, axis=0))
        for sid, failure_flags in failures_by_shop.items()
        if sid is not None and len(failure_flags) >= 5
    }
    shops = estimates.shop_failure_clusters(spark, data_dir).collect()
    points = np.array([row[1:5] for row in shops])
    labels = np.array([row[5] for row in shops])

    assert {row.sid: row[1:5] for row in shops} == expected
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()


def test_four_distinct_points_form_four_clusters_regardless_of_row_order(frame):
    points = frame("x double", *[(0.0,)] * 50, (0.001,), (0.002,), (1.0,))
    clustered = rows(fits.assign_clusters(points, ["x"], 4, seed=0))

    assert sorted(Counter(label for _, label in clustered).values()) == [1, 1, 1, 50]
    assert (
        rows(fits.assign_clusters(points.orderBy(F.desc("x")), ["x"], 4, seed=0))
        == clustered
    )
    assert rows(fits.assign_clusters(points.filter("x = 1"), ["x"], 4, seed=0)) == [
        (1.0, 0)
    ]

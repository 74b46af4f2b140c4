"""Property-based tests for reconciliation invariants."""

from dataclasses import replace

from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot import Comparison, metric_summary, reconcile
from tests.support import rows

SIDE_SCHEMA = "key string, value decimal(18,4)"
KEY_COMPARISON = Comparison(["key"], ["value"], tolerance="0.01")

tables = st.lists(
    st.tuples(
        st.sampled_from([None, "", " ", "a", "A", "黑"]),
        st.none() | st.decimals(-(10**9), 10**9, places=2),
    ),
    max_size=12,
)
fast_settings = settings(max_examples=4, deadline=None, derandomize=True, database=None)


@fast_settings
@given(tables)
def test_table_reconciles_with_itself_after_splitting_rows(frame, records):
    split_records = [(key, value and value / 2) for key, value in reversed(records)] * 2
    details = reconcile(
        frame(SIDE_SCHEMA, *records),
        frame(SIDE_SCHEMA, *split_records),
        replace(KEY_COMPARISON, tolerance=0),
    )

    assert rows(details.filter("NOT passed OR is_exception")) == []


@fast_settings
@given(tables, tables)
def test_swapping_source_and_target_only_changes_presence(frame, left, right):
    swapped_presence = {
        "both": "both",
        "source_only": "target_only",
        "target_only": "source_only",
    }
    forward, backward = (
        rows(
            reconcile(
                frame(SIDE_SCHEMA, *source), frame(SIDE_SCHEMA, *target), KEY_COMPARISON
            ),
            "key",
            "passed",
            "presence",
        )
        for source, target in ((left, right), (right, left))
    )

    assert forward == [
        (key, passed, swapped_presence[presence]) for key, passed, presence in backward
    ]


@fast_settings
@given(tables, tables)
def test_increasing_tolerance_never_adds_failures(frame, left, right):
    input_dfs = frame(SIDE_SCHEMA, *left), frame(SIDE_SCHEMA, *right)
    strict_failures, lenient_failures = (
        set(
            rows(
                reconcile(
                    *input_dfs, replace(KEY_COMPARISON, tolerance=tolerance)
                ).filter("NOT passed"),
                "key",
            )
        )
        for tolerance in (0, 10**8)
    )

    assert lenient_failures <= strict_failures


def test_detects_all_discrepancies_injected_into_line_items(spark, data_dir):
    line_items = (
        spark.read.parquet(f"{data_dir}/lineitem.parquet")
        .filter("year(l_shipdate) = 1997")
        .selectExpr(
            "l_orderkey AS id",
            "l_suppkey AS sid",
            "l_partkey % 20 AS item",
            "month(l_shipdate) AS month",
            "CAST(l_extendedprice AS decimal(18,2)) AS price",
        )
    )
    source = line_items.filter("(sid + item) % 29 != 0").selectExpr(
        "*",
        "price + CASE WHEN id % 53 = 0 THEN NULL WHEN id % 17 = 0 THEN 500 "
        "WHEN id % 19 = 0 THEN 0.01 ELSE 0 END AS amount",
    )
    target = line_items.filter("(sid + item) % 23 != 1").selectExpr(
        "*", "if(id % 59 = 0, 0, price) AS amount"
    )
    comparison = Comparison(["sid", "item", "month"], ["amount"], "0.01")
    summary = metric_summary(reconcile(source, target, comparison), comparison)

    assert rows(summary) == [("amount", "amount", 7281, 1284, 285, 222, 1266, False)]

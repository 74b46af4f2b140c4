"""Test aggregation and analysis jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from crossfoot.jobs import diagnostics, estimates, shops, warehouse
from tests.support import rows

pytestmark = pytest.mark.usefixtures("generated_code")

PROFIT_COLUMNS = "account_id sid msku report_date_month total_sales_amount"
SETTLEMENT_COLUMNS = "sid msku settlement_date settlement_sales_amount"


def june(day):
    return date(2026, 6, day)


def test_period_totals_filter_by_authorised_shops_and_inclusive_date_range(
    spark, small_tables
):
    daily_costs = [
        (1, june(1), 1),
        (1, june(30), 2),
        (1, date(2026, 7, 1), 4),
        (2, june(5), 8),
    ]
    input_dir = small_tables(
        wh_ad_daily=[
            "report sid report_date cost",
            *(("keyword", *row) for row in daily_costs),
            ("targeting", 1, june(2), None),
        ],
        shop_records=["sid", (1,), (1,)],
    )

    assert rows(
        warehouse.period_totals(spark, input_dir),
        "report",
        "sid",
        "report_date",
        "cost",
    ) == [
        ("keyword", 1, "2026-06-01 - 2026-06-30", 3),
        ("targeting", 1, "2026-06-01 - 2026-06-30", None),
    ]


def test_stock_totals_sum_across_depots_and_keep_null_keys(spark, small_tables):
    stock_rows = [(1, "a", "f", "x", 1), (1, "a", "f", "y", 2), (1, "a", None, "x", 4)]
    input_dir = small_tables(
        wh_stock=["sid msku fnsku depot afn_reserved_quantity", *stock_rows]
    )
    totals = warehouse.stock_totals(spark, input_dir)

    assert rows(totals, "fnsku", "afn_reserved_quantity") == [(None, 4), ("f", 3)]


def test_monthly_totals_group_by_calendar_month_and_subtract_refunds(
    spark, small_tables
):
    daily_sales = [(june(1), 5), (june(30), -2), (date(2026, 7, 1), 7), (None, 9)]
    input_dir = small_tables(
        wh_settlement=[SETTLEMENT_COLUMNS, *((1, "a", *row) for row in daily_sales)]
    )
    totals = warehouse.monthly_totals(spark, input_dir)

    assert rows(totals, "report_month", "settlement_sales_amount") == [
        (None, 9),
        ("2026-06", 3),
        ("2026-07", 7),
    ]


def test_two_level_totals_count_distinct_skus(spark, small_tables):
    order_rows = [
        ("A", "x", "f", 1),
        ("A", "x", "f", 2),
        ("A", "x", "g", 4),
        ("B", "x", "f", 8),
    ]
    input_dir = small_tables(
        wh_order_daily=["asin msku fnsku order_units", *order_rows]
    )
    totals = warehouse.two_level_totals(spark, input_dir)

    assert rows(totals, "asin", "sku_count", "order_units") == [
        ("A", 2, 7),
        ("B", 1, 8),
    ]


def test_missing_days_reports_gaps_between_ad_dates(spark, small_tables):
    input_dir = small_tables(
        wh_ad_daily=[
            "sid report_date",
            *((1, june(d)) for d in (2, 3, 3, 7, 9)),
            (None, june(5)),
        ],
        wh_traffic=[
            "sid report_date",
            *((1, june(d)) for d in (1, 4, 4, 6, 7, 12)),
            (2, june(8)),
        ],
    )

    assert rows(warehouse.missing_days(spark, input_dir)) == [
        (1, june(4), june(6), 3, 2),
        (1, june(8), june(8), 1, 0),
    ]


def test_computes_cumulative_and_seven_day_rolling_balances(spark, small_tables):
    input_dir = small_tables(
        wh_order_daily=[
            "sid report_date order_units",
            *[(1, june(1), 5)] * 2,
            (1, june(8), None),
        ],
        wh_settlement=[
            "sid settlement_date settlement_units",
            *((1, june(7), 4), (1, june(8), -1), (1, None, 50)),
        ],
    )

    assert rows(warehouse.order_settlement_balance(spark, input_dir)) == [
        (1, june(1), 10, 0, 10, 10),
        (1, june(7), 0, 4, 6, 6),
        (1, june(8), 0, -1, 7, -3),
    ]


def test_load_lag_is_measured_in_calendar_days(spark, small_tables):
    def make_row(sid, load_day):
        return sid, june(10), datetime(2026, 6, load_day, 0, 1)

    columns = "sid report_date loaded_at"
    input_dir = small_tables(
        wh_traffic=[
            columns,
            make_row(1, 9),
            make_row(1, 11),
            make_row(1, 11),
            make_row(None, 14),
        ],
        wh_settlement=[
            "sid settlement_date loaded_at",
            make_row(1, 11),
            make_row(2, 11),
        ],
        wh_ad_daily=[columns, (1, None, datetime(2026, 6, 1))],
        wh_order_daily=[columns],
    )

    assert rows(warehouse.load_lag_profile(spark, input_dir)) == [
        ("wh_settlement", "2026-06", 1, 2, 2, 1.0),
        ("wh_traffic", "2026-06", -1, 1, 1, 0.25),
        ("wh_traffic", "2026-06", 1, 2, 1, 0.75),
        ("wh_traffic", "2026-06", 4, 1, 0, 1.0),
    ]


def test_scope_exclusions_use_first_matching_reason(spark, small_tables):
    input_dir = small_tables(
        api_profit_rows=[
            PROFIT_COLUMNS,
            (1, " 1", "a ", "2026-06 ", "1"),
            (1, "3", "a", "2026-06", "1"),
        ],
        shop_records=["sid", (1,), (2,)],
        wh_settlement=[
            SETTLEMENT_COLUMNS,
            (1, " a", june(1), 1),
            *[(1, "A", june(1), 2)] * 2,
            (1, "a", date(2026, 7, 1), None),
            (3, "a", june(1), 8),
            (3, "-", june(1), 16),
        ],
    )

    assert rows(shops.scope_exclusions(spark, input_dir)) == [
        (1, "2026-06", "item_not_in_source", 2, 4),
        (1, "2026-07", "shop_not_in_source", 1, None),
        (3, "2026-06", "bad_key", 1, 16),
        (3, "2026-06", "unauthorised_shop", 1, 8),
    ]


def test_accounts_conflict_when_totals_differ_by_more_than_one_cent(
    spark, small_tables
):
    reported_sales = [
        (2, "1", "5"),
        (2, "1", "5"),
        (3, " 1", "10.01"),
        (4, "2", "n/a"),
        (5, "2", "3"),
    ]
    reported_sales += [(6, "2", "4"), (2, "3", "1"), (2, "-", "1"), (3, "-", "2")]
    input_dir = small_tables(
        api_profit_rows=[
            PROFIT_COLUMNS,
            *(
                (account_id, sid, "a", "2026-06", amount)
                for account_id, sid, amount in reported_sales
            ),
        ]
    )

    assert rows(shops.shared_shop_conflicts(spark, input_dir)) == [
        ("1", "2026-06", 2, 2, 10.0, 10.01, False, 10.01),
        ("2", "2026-06", 3, 4, 0.0, 4.0, True, 7.0),
    ]


@pytest.fixture
def order_tables(small_tables):
    product_metrics = [
        ("a", "1.01", "3"),
        ("b", "1.06", "0"),
        ("c", "50", "5"),
        ("d", None, "9"),
    ]
    return small_tables(
        api_product_rows=[
            "start_date sid sids asin amount volume",
            *((june(1), "", [1], *row) for row in product_metrics),
            (june(1), "1", None, "e", "1", "1"),
        ],
        wh_order_daily=[
            "report_date sid asin order_sales_amount order_count b2b_units",
            *(
                (june(9), 1, asin, 1, count, count)
                for asin, count in zip("abcd", (3, 0, 5, 8))
            ),
        ],
    )


def test_failure_count_decreases_as_tolerance_increases(spark, order_tables):
    failure_counts = diagnostics.tolerance_sweep(spark, order_tables).filter(
        "metric = 'amount'"
    )

    assert sorted(rows(failure_counts.drop("metric"))) == [
        (0, 5, 5, 2),
        (1, 5, 4, 2),
        (5, 5, 4, 2),
        (100, 5, 3, 2),
        (1000, 5, 3, 2),
        (10000, 5, 2, 2),
    ]


def test_metric_mapping_matches_by_value_and_breaks_ties_by_name(spark, order_tables):
    assert rows(estimates.metric_mapping_from_values(spark, order_tables)) == [
        ("amount", "order_sales_amount", 1 / 3, 3),
        ("volume", "b2b_units", 2 / 3, 3),
    ]


def test_rollup_reports_net_and_gross_differences(spark, small_tables):
    input_dir = small_tables(
        api_profit_rows=[
            PROFIT_COLUMNS,
            (1, "1", "a", "2026-06", "5"),
            (1, "1", "b", "2026-06", "1.01"),
        ],
        wh_settlement=[
            SETTLEMENT_COLUMNS,
            (1, "a", june(1), 7),
            (1, "b", june(1), 1),
            (2, "a", None, 3),
        ],
        shop_records=[
            "record_id sid country country_code",
            (1, 1, "", "de"),
            (2, 1, "FR", None),
        ],
    )

    assert rows(diagnostics.discrepancy_rollup(spark, input_dir)) == [
        ("all", None, None, None, 3, 2, -4.99, 5.01),
        ("country", None, None, None, 1, 1, -3.0, 3.0),
        ("country", "DE", None, None, 2, 1, -1.99, 2.01),
        ("month", None, "2", None, 1, 1, -3.0, 3.0),
        ("month", "DE", "1", "2026-06", 2, 1, -1.99, 2.01),
        ("shop", None, "2", None, 1, 1, -3.0, 3.0),
        ("shop", "DE", "1", None, 2, 1, -1.99, 2.01),
    ]


def test_rollup_returns_zero_grand_total_for_empty_input(spark, small_tables):
    input_dir = small_tables(
        api_profit_rows=[PROFIT_COLUMNS],
        wh_settlement=[SETTLEMENT_COLUMNS],
        shop_records=["sid"],
    )

    assert rows(diagnostics.discrepancy_rollup(spark, input_dir)) == [
        ("all", *[None] * 3, 0, 0, 0, 0)
    ]


def test_groups_key_variants_ignoring_case_and_whitespace(spark, small_tables):
    source_keys = [
        ("1", "É 1"),
        (" 1", "É 1"),
        ("1", "alone"),
        ("2", "é1"),
        ("1", " "),
        ("1", "\t"),
    ]
    input_dir = small_tables(
        api_profit_rows=["sid msku", *source_keys],
        wh_settlement=["sid msku", (1, "é1　"), (1, "É 1"), (1, "alone")],
    )

    assert rows(diagnostics.key_spelling_variants(spark, input_dir)) == [
        ("1", "É 1", "É 1", "é1", 2, 2, 1),
        ("1", "é1　", "é1", "é1", 2, 0, 1),
    ]

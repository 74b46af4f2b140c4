"""Test the standard reconciliation cases on small synthetic tables with hand-computed results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from crossfoot import Period
from crossfoot.jobs import reconciliations as jobs
from crossfoot.jobs.marketplace import JULY, JUNE
from crossfoot.plans.periods import select_covering_pulls
from tests.support import call, rows

pytestmark = pytest.mark.usefixtures("generated_code")

MAY_31, JUNE_1, JUNE_30, JULY_1, JULY_31 = (
    date(2026, *month_day) for month_day in ((5, 31), (6, 1), (6, 30), (7, 1), (7, 31))
)
FOR_JUNE = (JUNE_1, JUNE_30)
FOR_JULY = (JULY_1, JULY_31)
RESULT_COLUMNS = ("source_value", "target_value", "presence", "passed")
LISTING_COLUMNS = "origin request_sid sid store_id msku seller_sku asin"


def verdicts(details_df, metric, *key_columns):
    return rows(
        details_df.filter(details_df.metric == metric), *key_columns, *RESULT_COLUMNS
    )


@pytest.fixture
def profit_tables(small_tables):
    def make_profit_row(
        account_id, sid, msku, amount, period=FOR_JUNE, month="2026-06"
    ):
        return account_id, *period, sid, msku, month, amount

    return small_tables(
        api_profit_rows=[
            "account_id start_date end_date sid msku report_date_month total_sales_amount",
            *[make_profit_row(1, "1", "a", " 5 ")] * 2,
            make_profit_row(1, "1", "a", "12%"),
            make_profit_row(2, "1", "a", "10"),
            make_profit_row(1, "1", "a", "99", month="-"),
            make_profit_row(1, "1", "a", "99", period=(JUNE_1, date(2026, 6, 10))),
            make_profit_row(1, "1", "a", "4", period=FOR_JULY, month="2026-07"),
            make_profit_row(1, "1", "b ", "3"),
            make_profit_row(1, "1", "c", "1.02"),
            make_profit_row(1, "1", "delisted", "1"),
            make_profit_row(3, "1", "-", "1"),
        ],
        shop_records=["account_id sid", (2, 1), (1, 1)],
        listing_records=[
            LISTING_COLUMNS,
            ("fresh", 1, None, None, "a", None, None),
            ("fresh", 1, None, 1, "", " b", None),
            ("fresh", 9, 1, None, "c", None, None),
            ("cached", 1, 1, None, "delisted", None, None),
        ],
        wh_settlement=[
            "sid msku settlement_date settlement_sales_amount",
            (1, "a", JUNE_1, Decimal("4.01")),
            (1, "a", JUNE_30, 6),
            (1, "a", MAY_31, 50),
            (1, "a", JULY_1, 4),
            (1, "b", JUNE_1, 3),
            (1, "c", JUNE_1, 1),
            (1, "delisted", JUNE_1, 1),
        ],
    )


def test_selects_minimal_set_of_pulls_covering_period():
    june_halves = [
        Period(JUNE_1, date(2026, 6, 15)),
        Period(date(2026, 6, 16), JUNE_30),
    ]

    assert select_covering_pulls(
        [*june_halves, JULY, JUNE], Period(JUNE_1, JULY_31)
    ) == [JUNE, JULY]
    assert select_covering_pulls(june_halves, JUNE) == june_halves


def test_reconciles_each_account_independently_across_all_months(spark, profit_tables):
    # Account 1: SKU "a" matches only in July, "b" is target-only, "b " is source-only,
    # "c" has a value mismatch and "delisted" matches.
    # Account 2 has "a" only in June, and account 3 has no valid rows.
    assert rows(jobs.single_account_reconciliation(spark, profit_tables)) == [
        (1, 7, 5, 1, 2, False),
        (2, 3, 2, 0, 2, False),
        (3, 0, 0, 0, 0, True),
    ]


@pytest.fixture
def ad_tables(small_tables):
    def make_ad_row(
        report,
        period,
        profile_id,
        spends,
        ad_type="sp",
        sid=None,
        request_profile_ids=("p1", "p2"),
    ):
        return (
            1,
            report,
            *period,
            list(request_profile_ids),
            sid,
            profile_id,
            ad_type,
            spends,
        )

    def make_response(call_id, request_id, period, profile_ids, records, **overrides):
        arguments = json.dumps(
            {"report_date": "%s - %s" % period, "profile_ids": profile_ids}
        )
        body = {"data": [{"sponsored_type": "sp", **fields} for fields in records]}
        request_fields = {
            "request_id": request_id,
            "feed": "search_term",
            "arguments": arguments,
        }
        return call(call_id, body, **request_fields, **overrides)

    total_and_detail_records = [{"spends": 9}, {"profile_id": "p1", "spends": 2}]
    first_page = make_response(1, 1, FOR_JULY, ["p1", "p2"], total_and_detail_records)
    return small_tables(
        api_ad_rows=[
            "account_id report start_date end_date request_profile_ids sid profile_id "
            "sponsored_type spends",
            make_ad_row("keyword", FOR_JUNE, "p1", "1", ad_type=" SP "),
            make_ad_row(
                "keyword", FOR_JUNE, "", "2", request_profile_ids=["p1", "unknown"]
            ),
            make_ad_row("keyword", FOR_JUNE, "p1", "40", ad_type="sb"),
            make_ad_row("keyword", FOR_JUNE, None, "80"),
            make_ad_row("keyword", FOR_JUNE, "unknown", "7"),
            make_ad_row("keyword", FOR_JUNE, "p1", "6", sid="5"),
            make_ad_row("keyword", FOR_JULY, "p1", "90"),
            make_ad_row("targeting", FOR_JULY, "p2", "4"),
            make_ad_row("search_term", FOR_JUNE, "p1", "8"),
        ],
        api_responses=[
            None,
            first_page,
            first_page,
            make_response(
                2,
                1,
                FOR_JULY,
                ["p1", "p2"],
                [{"profile_id": "p1", "spends": "3"}],
                page_no=1,
            ),
            make_response(3, 2, FOR_JULY, ["p2"], [{"spends": 1}], elapsed_ms=300_001),
            make_response(4, 3, (date(2026, 5, 1), MAY_31), ["p1"], [{"spends": 70}]),
        ],
        shop_records=[
            "record_id account_id sid profile_id",
            *((1, 1, 8, "p1"), (2, 1, 1, "p1"), (3, 1, 2, "p2"), (4, 2, 3, "unknown")),
        ],
        wh_ad_daily=[
            "report sid report_date cost",
            ("keyword", 1, JUNE_30, 3),
            ("keyword", 1, JULY_1, 50),
            ("keyword", 2, JUNE_1, 50),
            ("keyword", 5, JUNE_1, 6),
            ("targeting", 2, JULY_31, 5),
            ("search_term", 1, JULY_1, 5),
            ("search_term", 2, JULY_1, 1),
            ("search_term", 1, JUNE_1, 8),
        ],
    )


@pytest.fixture
def product_tables(small_tables):
    earlier_load_ts = datetime(2026, 8, 1)
    later_load_ts = datetime(2026, 8, 2)
    return small_tables(
        api_product_rows=[
            "start_date end_date request_sids sid sids asin volume cate_rank sessions",
            (*FOR_JUNE, "1", "", [2], "A", "2", "30", "1"),
            (*FOR_JUNE, "1, 2", " ", [1], "A", "3", None, None),
            (*FOR_JUNE, "1,2", None, [1, 2], "A", "50", None, None),
            (*FOR_JUNE, "2", "1", None, "A", "60", None, None),
            (*FOR_JUNE, "1,2", "2", None, "B", "1", "4", "2"),
            (*FOR_JUNE, "1", "1", None, "unlisted", "1", None, None),
            (*FOR_JULY, "1", "1", None, "A", "70", "7", "9"),
        ],
        listing_records=[
            LISTING_COLUMNS,
            ("fresh", 1, None, None, None, None, " A"),
            ("fresh", 2, None, None, None, None, "B"),
            ("cached", 1, None, None, None, None, "unlisted"),
        ],
        wh_order_daily=[
            "sid asin msku report_date order_units",
            (1, "A", "x", JUNE_1, 1),
            (1, "A", "y", JUNE_30, 4),
            (1, "A", "y", JULY_1, 9),
            (2, "B ", "z", JUNE_1, 1),
            (1, "unlisted", "u", JUNE_1, 1),
        ],
        wh_traffic=[
            "sid asin report_date loaded_at cate_rank sessions_browser",
            (1, "A", JULY_31, earlier_load_ts, 99, 2),
            (1, "A", JULY_31, later_load_ts, 7, 2),
            (1, "A", JULY_31, later_load_ts, None, 2),
            (1, "A", JULY_1, later_load_ts, 50, 2),
            (1, "A", JUNE_30, earlier_load_ts, 30, 1),
            (2, "B", JUNE_30, earlier_load_ts, 4, 2),
        ],
    )

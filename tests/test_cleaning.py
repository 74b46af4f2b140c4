from datetime import date

from pyspark.sql import functions as F

from crossfoot.jobs.marketplace import clean_ads, clean_profit
from crossfoot.operators import cleaning, rollups
from crossfoot.operators.scoping import restrict_to_listings, with_constant_keys
from crossfoot.operators.screens import RowFilter
from tests.support import rows

AD_SCHEMA = (
    "id int, report string, sponsored_type string, profile_id string, "
    "keyword_id string, target_id string"
)
PRODUCT_SCHEMA = (
    "id int, asin string, sid string, sids array<bigint>, "
    "asins array<struct<asin:string,sid:string>>, "
    "parent_asins array<struct<parent_asin:string,sid:string>>"
)


def test_clean_ads_filters_by_type_drops_totals_and_fills_search_term_target_ids(frame):
    ads_df = frame(
        AD_SCHEMA,
        (1, "search_term", " SP\t", "p", "k", ""),
        (2, "search_term", "sp", "p", "k", " "),
        (3, "keyword", "sp", "p", "k", None),
        (4, "keyword", "sb", "p", "k", "t"),
        (5, "keyword", None, "p", "k", "t"),
        (6, "keyword", "sp", "\xa0", "k", "t"),
        (7, "keyword", "sp", None, None, None),
    )

    assert rows(clean_ads(ads_df), "id", "target_id") == [(1, "k"), (2, " "), (3, None)]
    assert rows(clean_ads(clean_ads(ads_df))) == rows(clean_ads(ads_df))


def test_cleaners_are_noops_when_required_columns_are_missing(frame):
    warehouse_df = frame("sid bigint, msku string, cost int", (None, "-", 1))

    for cleaner in (clean_ads, clean_profit, cleaning.resolve_product_shop):
        assert rows(cleaner(warehouse_df)) == [(None, "-", 1)]


def test_resolves_product_shop_from_first_unambiguous_column(frame):
    products_df = frame(
        PRODUCT_SCHEMA,
        (1, "A", "9", [1], None, None),
        (2, "A", "", [1, 2], [("A ", "2"), ("A", "2"), ("B", "1"), None], None),
        (3, "A", None, [3, None, 3], [("A", "1"), ("A", "2")], None),
        (4, "A", None, [1, 2], [("A", None)], [("A", "4"), ("B", "5")]),
        (5, "A", None, [1, 2], [], []),
        (6, "A", " ", [1], None, None),
    )

    assert rows(
        cleaning.resolve_product_shop(products_df), "id", "sid", "resolved_by"
    ) == [
        (1, "9", "sid"),
        (2, "2", "asins"),
        (3, "3", "sids"),
        (4, "4", "parent_asins"),
    ]


def test_rejected_rows_list_their_placeholder_key_columns(frame):
    records_df = frame(
        "sid string, msku string", ("1", "--"), (" - ", None), ("2", "\t")
    )
    flagged_df = cleaning.flag_placeholder_keys(records_df, ["sid", "msku"])

    assert rows(flagged_df, "status", "bad_keys") == [
        ("clean", None),
        ("rejected", "msku"),
        ("rejected", "sid,msku"),
    ]


def test_coerce_metrics_counts_invalid_values_and_reports_overflow(frame):
    input_rows = [(1, "1.5", None), (2, "", "12%"), (3, "1", "-1e999")]
    records_df = frame("id int, a string, b string", *input_rows)

    assert rows(cleaning.coerce_metrics(records_df, ["a", "b"])) == [
        (1, 1.5, None, 0, None),
        (2, None, None, 2, None),
        (3, 1.0, float("-inf"), 0, "b"),
    ]


def test_cleaning_profile_reports_zeros_for_group_without_clean_rows(frame):
    raw_df = frame(
        "kind string, m string", ("a", "1"), ("a", ""), ("a", None), (None, "2")
    )
    cleaner = RowFilter(lambda df: cleaning.keep_category.mark(df, "kind", "a"))
    profile_df = cleaning.cleaning_profile(raw_df, cleaner, ["kind"], ["m"])

    assert rows(profile_df) == [(None, "m", 1, 0, 0, 0), ("a", "m", 3, 3, 2, 1)]


def test_constant_keys_do_not_overwrite_existing_columns(frame):
    keyed_df = with_constant_keys(
        frame("a string", ("own",)), {"a": "x", "b": "y", "c": None}
    )

    assert rows(keyed_df) == [("own", "y")]


def test_restrict_to_listings_does_not_duplicate_rows_for_shared_shop(frame):
    listings_df = frame(
        "request_sid string, sid string, item string", ("7", "7", "A"), ("8", "7", "A")
    )
    owners_df = frame("sid string, account_id bigint", ("7", 1))
    records_df = frame(
        "id int, account_id bigint, shops array<string>, sid string, asin string",
        (1, 1, [], " 7", "A\t"),
        (2, 2, [], "7", "A"),
        (3, 2, ["7", "8"], "7", "A"),
        (4, 1, ["9"], "7", "A"),
        (5, 1, [], "7", "a"),
    )
    shops = F.col("shops")
    filtered_df = restrict_to_listings(
        records_df, listings_df, "asin", request_shops=shops, owners=owners_df
    )

    assert rows(filtered_df, "id") == [(1,), (3,)]


def test_rollup_preserves_null_latest_value_and_aggregates_null_keys(frame):
    earlier_date = date(2026, 6, 1)
    later_date = date(2026, 6, 2)
    daily_df = frame(
        "sid int, day date, rank int, visits int",
        (1, earlier_date, 5, 1),
        (1, later_date, None, None),
        (None, later_date, 3, 2),
        (None, later_date, 4, 2),
    )
    rollup_df = rollups.aggregate_states_and_flows(
        daily_df, ["sid"], ["day"], ["rank"], ["visits"]
    )

    assert rows(rollup_df) == [(None, later_date, 4, 4), (1, later_date, None, 1)]

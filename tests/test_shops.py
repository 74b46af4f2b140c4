import json
from datetime import date

import pytest

from crossfoot.operators import directory
from crossfoot.sources.call_log import CALL_SCHEMA
from tests.support import rows


def test_parses_shop_id_name_and_country_from_text(frame):
    # The shop data is synthetic.
    body = (
        "可访问的店铺如下:\r\n"
        "- sid: 7, 店铺名: Shop-7, 国家: 加拿大(CA)\r\n"
        "SID：08，Country：EU/DE，Shop_Name：old: Second US\n"
        "psid: 9, closed\n"
        "sid:10, , Third-MX, 国家: 墨西哥MX\n"
        "- sid : 11"
    )

    assert set(
        rows(directory.parse_text_shop_lists(frame("body string", (body,)), []))
    ) == {
        (2, "7", "Shop-7", "CA"),
        (3, "08", "Second US", "DE"),
        (5, "10", "Third-MX", "MX"),
        (6, "11", None, None),
    }


def test_fills_missing_shop_ids_and_preserves_existing_values(frame):
    shops = frame(
        "record_id int, account_id int, sid bigint, profile_id string",
        (1, 1, 10, "p"),
        (2, 1, 11, "p"),
        (3, 1, None, "q"),
        (4, 2, 20, "r"),
    )
    ad_records = frame(
        "id int, account_id int, sid string, profile_id string, request_profile_ids array<string>",
        (1, 1, None, "p", ["p", "q"]),
        (2, 1, " ", "p", []),
        (3, 1, "", None, ["r", "p", None]),
        (4, 1, None, "unknown", ["p"]),
        (5, 1, None, None, ["p", "p"]),
        (6, 1, "", "q", ["p"]),
        (7, 2, None, "p", None),
    )

    enriched_df = directory.fill_shop_ids(ad_records, shops)
    assert rows(enriched_df, "id", "sid", "profile_id", "matched_by") == [
        (1, "11", "p", "profile"),
        (2, " ", "p", "profile"),
        (3, "11", "p", "request"),
        (4, "11", "unknown", "request"),
        (5, None, None, "none"),
        (6, "", "q", "profile"),
        (7, None, "p", "none"),
    ]

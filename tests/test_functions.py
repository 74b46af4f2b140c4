import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from crossfoot.functions import dates, numbers, text

WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
VALUE = "value"


@pytest.fixture
def check(frame):
    """Return a helper that asserts an expression's output for each input in column ``value``."""

    def assert_expression(expression, examples, data_type="string"):
        examples = list(examples.items() if isinstance(examples, dict) else examples)
        input_df = frame(f"{VALUE} {data_type}", *((value,) for value, _ in examples))
        assert [
            tuple(row) for row in input_df.select(VALUE, expression).collect()
        ] == examples

    return assert_expression


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }

    assert set(text.WHITE_SPACE) == spaces - separators


def test_key_normalization(check):
    padded = f"\t\xa0A b{WIDE_SPACE}"
    check(text.scope_key(VALUE), {padded: "A b", " ": None, "-": "-", None: None})
    check(text.clean_key(VALUE), {" - ": None, "--": "--", "": None})
    check(
        text.is_placeholder(VALUE),
        {None: True, WIDE_SPACE: True, " - ": True, "--": False},
    )
    check(text.match_key(VALUE), {padded: "ab", "GRÜN": "grün", text.WHITE_SPACE: ""})


def test_id_lists(check):
    check(text.split_ids(VALUE), {" 1,,2 ,1": ["1", "2", "1"], "": [], None: None})
    check(
        text.single_distinct_id_or_null(VALUE),
        [(["7", None, "", "7"], "7"), (["7", " 7"], None), ([], None), (None, None)],
        "array<string>",
    )


def test_to_double_parses_only_decimal_strings(check):
    valid = {
        " 1.5 ": 1.5,
        "+2": 2.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        "\t-7\n": -7.0,
    }
    invalid = [
        "",
        "--",
        "12%",
        "1,000",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        "１２",
        "\xa07",
        "1e",
        ".",
    ]
    check(numbers.to_double(VALUE), valid | dict.fromkeys(invalid))


def test_normalize_month_parses_serial_dates_and_free_text(check):
    check(
        dates.normalize_month(VALUE),
        {
            "46204": "2026-07",
            "46203.99": "2026-06",
            "2026/7/1": "2026-07",
            "from 2026.11": "2026-11",
            "2026年6月": "2026-06",
            "2026-06-30 09:30:00": "2026-06",
            "2026-13": None,
            "462040": None,
            "soon": None,
            None: None,
        },
    )


def test_month_index_is_consecutive_and_null_for_invalid_months(check):
    month_offset = dates.to_month_index(VALUE) - dates.to_month_index(F.lit("2025-12"))
    check(
        month_offset,
        {"2026-01": 1, "2026-1": None, "2026-13": None, "2026-01\n": None, " - ": None},
    )


def test_parse_date_requires_valid_iso_date(check):
    invalid = [
        "2026-6-1",
        "2026-02-30",
        "2026/06/01",
        "2026-06-01 10:00",
        "0000-01-01",
        "",
    ]
    check(
        dates.parse_date(F.col(VALUE)),
        {"2026-06-01": date(2026, 6, 1)} | dict.fromkeys(invalid),
    )


def test_hour_start_ignores_session_time_zone_dst_gap(check):
    dst_gap_examples = {datetime(2026, 9, 6, 0, 30): datetime(2026, 9, 6, 0, 0)}
    check(dates.hour_start(VALUE), dst_gap_examples, "timestamp_ntz")

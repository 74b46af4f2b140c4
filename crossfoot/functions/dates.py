"""Expressions for dates, ``YYYY-MM`` months and period labels, independent of session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossfoot.frames import column
from crossfoot.functions.text import as_text

UNKNOWN_PERIOD = "unknown_period"
# The month label format used in reports and trackers, and the pattern that parses it.
MONTH_LABEL = "%d年%d月"
MONTH_LABEL_PATTERN = r"(\d{4})年(\d{1,2})月"
# Matches a year and month anywhere in free text.
MONTH_TEXT_PATTERN = r"(\d{4})[-/.年](\d{1,2})"
# Spreadsheets store dates as the number of days since this epoch.
DAY_SERIAL_EPOCH = date(1899, 12, 30)
DAY_SERIAL_PATTERN = r"^(\d{5})(?:\.\d+)?\z"


def to_month(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring_index(column(date_col).cast("date").cast("string"), "-", 2)


def to_month_index(month: Column | str) -> Column:
    """Convert ``YYYY-MM`` to a sequential month index, or null if the month is invalid."""
    month = column(month)
    month_index = F.substring(month, 1, 4).cast("int") * 12 + F.substring(
        month, 6, 2
    ).cast("int")
    return F.when(month.rlike(r"^\d{4}-(?:0[1-9]|1[0-2])\z"), month_index)


def parse_date(text: Column, separator: str = "-") -> Column:
    """Parse a ``YYYY-MM-DD`` date with the given separator; return null for any other text."""
    is_well_formed = text.rlike(
        rf"^(?!0000)\d{{4}}[{separator}]\d\d[{separator}]\d\d\z"
    )
    return F.when(is_well_formed, F.translate(text, separator, "-").try_cast("date"))


def extract_dates(text: Column) -> Column:
    """Extract all valid ``YYYY-MM-DD`` dates from a string, in order of appearance."""
    matches = F.regexp_extract_all(text, F.lit(r"\d{4}-\d\d-\d\d"), 0)
    return F.array_compact(
        F.transform(matches, lambda candidate: parse_date(candidate))
    )


def period_label(start: Column, end: Column) -> Column:
    """Label a date range with its month, with its first and last months, or as unknown."""
    start_label, end_label = (
        F.format_string(MONTH_LABEL, F.year(day), F.month(day)) for day in (start, end)
    )
    return (
        F.when(start.isNull(), UNKNOWN_PERIOD)
        .when(F.trunc(start, "month") == F.trunc(end, "month"), start_label)
        .otherwise(F.concat_ws("-", start_label, end_label))
    )


def extract_month(text: Column, pattern: str = MONTH_TEXT_PATTERN) -> Column:
    """Extract the first year and month from a string, or null if missing or invalid."""
    year, month = (F.regexp_extract(text, pattern, group) for group in (1, 2))
    is_valid_month = F.nullif(month, F.lit("")).cast("int").between(1, 12)
    return F.when(is_valid_month, F.concat_ws("-", year, F.lpad(month, 2, "0")))


def normalize_month(value: Column | str) -> Column:
    """Normalize a date, timestamp, spreadsheet serial date or free text to ``YYYY-MM``."""
    text = as_text(value)
    days = F.regexp_extract(text, DAY_SERIAL_PATTERN, 1).cast("int")
    serial_month = to_month(
        F.date_add(F.lit(DAY_SERIAL_EPOCH.isoformat()).cast("date"), days)
    )
    return F.when(text.rlike(DAY_SERIAL_PATTERN), serial_month).otherwise(
        extract_month(text)
    )


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a wall-clock timestamp to the hour, avoiding ``date_trunc``'s time zone conversion."""
    timestamp = column(timestamp)
    parts = (F.year(timestamp), F.month(timestamp), F.day(timestamp), F.hour(timestamp))
    return F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))

"""Row-level cleaning rules.

A rule is a no-op when its columns are missing, so one cleaner can run on both source and target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import column, has_columns, quoted
from crossfoot.functions.numbers import is_number, to_double
from crossfoot.functions.text import (
    as_text,
    is_placeholder,
    non_empty,
    scope_key,
    single_distinct_id_or_null,
    trim,
)
from crossfoot.operators.screens import (
    KEEP_FLAG,
    RowFilter,
    init_keep_flag,
    update_keep_flag,
)


@RowFilter
def keep_category(frame: DataFrame, name: str, value: str) -> DataFrame:
    """Keep rows in one category, ignoring case and surrounding whitespace. Nulls are dropped."""
    if not has_columns(frame, name):
        return frame
    return update_keep_flag(frame, F.lower(trim(name)) == value.lower())


@RowFilter
def drop_total_rows(frame: DataFrame, key: str) -> DataFrame:
    """Drop a report's grand total rows, identified by a blank ``key``."""
    return (
        update_keep_flag(frame, trim(key) != "") if has_columns(frame, key) else frame
    )


@RowFilter
def drop_placeholder_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any required key is a placeholder."""
    if not has_columns(frame, *keys):
        return frame
    return update_keep_flag(frame, ~reduce(or_, map(is_placeholder, keys)))


def flag_placeholder_keys(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``status`` (clean or rejected) and ``bad_keys``, the key columns with placeholders."""
    bad_keys = _join_matching_names({key: is_placeholder(key) for key in keys})
    status = F.when(bad_keys.isNull(), "clean").otherwise("rejected")
    return frame.withColumns({"status": status, "bad_keys": bad_keys})


def fill_key(
    frame: DataFrame, key: str, fallback: str, where: Column | None = None
) -> DataFrame:
    """Fill an empty ``key`` from ``fallback`` as a string, in rows matching ``where`` if given."""
    if not has_columns(frame, key, fallback):
        return frame
    filled = F.coalesce(non_empty(key), as_text(fallback))
    if where is not None:
        filled = F.when(where, filled).otherwise(as_text(key))
    return frame.withColumn(key, filled)


def fill_from_sole_element(
    frame: DataFrame, key: str, values: Column | str, *, if_blank: bool = False
) -> DataFrame:
    """Fill an empty ``key`` from a single-element array. ``if_blank`` also fills blank keys."""
    values = column(values)
    is_missing = F.isnull(scope_key(key) if if_blank else non_empty(key))
    filled = F.when(is_missing & (F.size(values) == 1), as_text(F.get(values, 0)))
    return frame.withColumn(key, filled.otherwise(as_text(key)))


def resolve_product_shop(records: DataFrame) -> DataFrame:
    """Resolve each product record's ``sid`` and store its source column name in ``resolved_by``.

    The record's own ID takes precedence, followed by the first nested list that identifies exactly
    one shop. Unresolved records are dropped.
    """
    if not has_columns(records, "asin"):
        return records

    def get_matching_sid(array_col: str, asin_field: str) -> Column:
        matching = F.filter(
            array_col, lambda entry: trim(entry[asin_field]) == trim("asin")
        )
        return single_distinct_id_or_null(matching["sid"])

    candidates = {
        "sid": non_empty("sid"),
        "asins": get_matching_sid("asins", "asin"),
        "sids": single_distinct_id_or_null("sids"),
        "parent_asins": get_matching_sid("parent_asins", "parent_asin"),
    }
    candidates = {
        name: sid for name, sid in candidates.items() if name in records.columns
    }
    if not candidates:
        return records
    source_names = (F.when(sid.isNotNull(), name) for name, sid in candidates.items())
    resolved = records.withColumns(
        {
            "resolved_by": F.coalesce(*source_names),
            "sid": F.coalesce(*candidates.values()),
        }
    )
    return resolved.filter(trim("sid") != "")


def coerce_metrics(frame: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Cast metric strings to doubles. Invalid values become null and are counted in ``junk_count``.

    Values that overflow a double become infinite, and ``oversized`` lists the affected metrics.
    """
    raw_cols = {name: f"_raw_{index}" for index, name in enumerate(metrics)}
    parsed = frame.withColumns(
        {raw_cols[name]: column(name) for name in metrics}
    ).withColumns({name: to_double(name) for name in metrics})
    invalid_flags = (
        F.isnotnull(raw_cols[name]) & F.isnull(quoted(name)) for name in metrics
    )
    overflow_flags = {name: F.abs(column(name)) == float("inf") for name in metrics}
    return parsed.withColumns(
        {
            "junk_count": sum(flag.cast("int") for flag in invalid_flags),
            "oversized": _join_matching_names(overflow_flags),
        }
    ).drop(*raw_cols.values())


def cleaning_profile(
    raw_df: DataFrame,
    cleaner: RowFilter,
    group_cols: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Count raw rows, clean rows, and non-null and numeric clean values per group and metric.

    The cleaner flags rows without dropping them, so all counts come from a single scan.
    """
    is_clean = F.col(KEEP_FLAG)
    metric_counts = (
        F.struct(
            F.lit(name).alias("metric"),
            F.count("*").alias("raw_rows"),
            F.count_if(is_clean).alias("clean_rows"),
            F.count_if(is_clean & column(name).isNotNull()).alias("filled_rows"),
            F.count_if(is_clean & is_number(name)).alias("numeric_rows"),
        )
        for name in metrics
    )
    flagged = cleaner.mark(init_keep_flag(raw_df))
    counts = flagged.groupBy(*group_cols).agg(F.array(*metric_counts).alias("_counts"))
    return counts.select(*group_cols, F.inline("_counts"))


def _join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    return non_empty(
        F.concat_ws(",", *(F.when(cond, name) for name, cond in conditions.items()))
    )

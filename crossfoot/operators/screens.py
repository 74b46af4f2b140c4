"""Filters that can drop or just flag rows, so that one pass can count the rows each one rejects."""

from __future__ import annotations

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP_FLAG = "_kept"


class RowFilter:
    """Decorator that turns a function using ``update_keep_flag`` into a filter that drops rows.

    ``mark`` is the wrapped function. It takes and returns a DataFrame with the ``KEEP_FLAG`` column
    and must not add or remove rows. To compose filters, call one filter's ``mark`` from another.
    """

    def __init__(self, mark: Callable[..., DataFrame]) -> None:
        update_wrapper(self, mark)
        self.mark = mark

    def __call__(
        self, rows: DataFrame, *arguments: object, **options: object
    ) -> DataFrame:
        return filter_by_keep_flag(
            self.mark(init_keep_flag(rows), *arguments, **options)
        )


def init_keep_flag(rows: DataFrame) -> DataFrame:
    """Set the keep flag to true on every row, as input for ``RowFilter.mark``."""
    return rows.withColumn(KEEP_FLAG, F.lit(True))


def update_keep_flag(flagged_df: DataFrame, condition: Column) -> DataFrame:
    """Clear the keep flag on rows where ``condition`` is false or null."""
    return flagged_df.withColumn(
        KEEP_FLAG, F.col(KEEP_FLAG) & F.coalesce(condition, F.lit(False))
    )


def filter_by_keep_flag(flagged_df: DataFrame) -> DataFrame:
    """Keep the rows that passed every filter and drop the flag column."""
    return flagged_df.filter(KEEP_FLAG).drop(KEEP_FLAG)

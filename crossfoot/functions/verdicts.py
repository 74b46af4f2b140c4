"""Two independent reconciliation checks on source and target sums.

An absolute tolerance decides whether a pair *passes*, and a relative threshold decides whether it
is an *exception*. With tolerance 0.01 and threshold 0.001, 1.01 vs. 1 passes but is an exception,
while 1001 vs. 1000 fails but is not an exception.
Oversized amounts fail here and count as exceptions; ``operators.exact_sums`` compares exact sums.
Most pairs are equal, so each check tests for equality before doing any decimal arithmetic.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from crossfoot.functions.numbers import is_oversized

BOTH = "both"
SOURCE_ONLY = "source_only"
TARGET_ONLY = "target_only"


def presence(source_count: Column, target_count: Column) -> Column:
    """Classify a key as source-only, target-only or present in both, based on row counts."""
    return (
        F.when(target_count == 0, SOURCE_ONLY)
        .when(source_count == 0, TARGET_ONLY)
        .otherwise(BOTH)
    )


def is_within_tolerance(
    left: Column, right: Column, tolerance: Decimal | Column
) -> Column:
    """Return whether two amounts differ by at most the tolerance, or null if either is null."""
    return F.abs(left - right) <= F.lit(tolerance)


def passes_reconciliation(
    source: Column, target: Column, key_presence: Column, tolerance: Decimal | Column
) -> Column:
    """Return whether a key exists on both sides with sums that are within tolerance or both null.

    The result is never null.
    """
    within_tolerance = F.coalesce(
        is_within_tolerance(source, target, tolerance), F.lit(False)
    )
    sums_match = F.equal_null(source, target) | within_tolerance
    return (key_presence == BOTH) & sums_match & ~is_oversized(source)


def diff_rate(source: Column, target: Column) -> Column:
    """Return the absolute difference relative to the target.

    If the ratio is undefined, return 1 when either side is non-zero, otherwise null.
    """
    rate = F.try_divide(
        F.abs(source - target).cast("double"), F.abs(target).cast("double")
    )
    mismatch_rate = F.coalesce(rate, F.when(_either_nonzero(source, target), 1.0))
    return F.when(source == target, F.when(target != 0, 0.0)).otherwise(mismatch_rate)


def is_exception(source: Column, target: Column, threshold: Decimal) -> Column:
    """Return whether ``diff_rate`` exceeds the threshold. Avoids division and is never null."""
    exceeds_threshold = F.when(
        target != 0, F.abs(source - target) > F.abs(target) * F.lit(threshold)
    )
    fallback = _either_nonzero(source, target) if threshold < 1 else F.lit(False)
    has_large_diff = ~F.equal_null(source, target) & F.coalesce(
        exceeds_threshold, fallback, F.lit(False)
    )
    return has_large_diff | is_oversized(source)


def signed_diff(source: Column, target: Column) -> Column:
    """Return source minus target, treating a null or missing sum as 0."""
    return F.coalesce(source, F.lit(0)) - F.coalesce(target, F.lit(0))


def _either_nonzero(source: Column, target: Column) -> Column:
    return (source != 0) | (target != 0)

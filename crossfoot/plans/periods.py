"""Date ranges and helpers for selecting the feed pulls that cover them."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossfoot.frames import quoted
from crossfoot.functions.dates import MONTH_LABEL


class UncoveredPeriodError(ValueError):
    """A feed's pulls do not exactly cover the case's period, so its sums cannot be compared."""


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The period ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        """Create a period spanning a full calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @property
    def label(self) -> str:
        """The period's month, or its first and last months, formatted for report names."""
        months = (MONTH_LABEL % (day.year, day.month) for day in (self.start, self.end))
        return "-".join(dict.fromkeys(months))

    def contains(self, date_column: str) -> Column:
        """Build a date range filter that supports predicate pushdown."""
        return F.expr(
            f"{quoted(date_column)} BETWEEN DATE'{self.start}' AND DATE'{self.end}'"
        )

    def __str__(self) -> str:
        return f"{self.start} - {self.end}"


def find_overlapping_pulls(df: DataFrame, period: Period) -> set[Period]:
    """Return the distinct ``start_date`` to ``end_date`` ranges that overlap ``period``."""
    overlaps = f"greatest(start_date, DATE'{period.start}') <= least(end_date, DATE'{period.end}')"
    ranges = df.select("start_date", "end_date").dropna().filter(overlaps).distinct()
    return {Period(*bounds) for bounds in ranges.collect()}


def select_covering_pulls(pulls: Iterable[Period], period: Period) -> list[Period]:
    """Return the fewest non-overlapping pulls that exactly cover ``period``, in date order.

    A pull is aggregated over its whole date range and cannot be split. Raises
    ``UncoveredPeriodError`` if there are pulls but no exact cover. Returns an empty list if there
    are no pulls.
    """
    pulls = sorted(pulls)
    shortest_chains: dict[date, list[Period]] = {period.start: []}
    for pull in pulls:
        if pull.start in shortest_chains:
            chain = [*shortest_chains[pull.start], pull]
            next_day = pull.end + timedelta(1)
            shortest_chains[next_day] = min(
                shortest_chains.get(next_day, chain), chain, key=len
            )
    covering_pulls = shortest_chains.get(period.end + timedelta(1), [])
    if pulls and not covering_pulls:
        available = ", ".join(map(str, pulls))
        raise UncoveredPeriodError(
            f"No pulls add up to {period}; the feed has {available}"
        )
    return covering_pulls


def build_pull_filter(pulls: Iterable[Period]) -> Column:
    """Build a filter for rows whose ``start_date`` and ``end_date`` match one of the pulls."""
    predicates = (
        f"start_date = DATE'{pull.start}' AND end_date = DATE'{pull.end}'"
        for pull in pulls
    )
    return F.expr(" OR ".join(predicates) or "false")

"""Tests for backfills and incremental updates of stored results."""

from pyspark.sql import functions as F

from crossfoot import Comparison, reconcile
from crossfoot.plans.backfill import backfill
from crossfoot.plans.recheck import StoredComparison
from tests.support import list_data_files, rows

SIDE_SCHEMA = "month string, key string, value int"
MONTHLY_COMPARISON = Comparison(["month", "key"], ["value"])


def test_backfill_skips_completed_months_unless_marked_for_rerun(spark, frame, folder):
    requested_months = []

    def run_backfill(results, months, rerun=()):
        def compare(pending_months):
            requested_months.append(pending_months)
            return frame("run_month string, n int", *results).filter(
                F.col("run_month").isin(pending_months)
            )

        return rows(backfill(spark, compare, months, folder, rerun))

    may, june, july = "2026-05", "2026-06", "2026-07"
    assert run_backfill([(may, 1), (june, 1)], [may, june]) == [(may, 1), (june, 1)]
    assert run_backfill([(may, 2), (july, 2)], [may, june, july], [june]) == [
        (may, 1),
        (july, 2),
    ]
    assert run_backfill([(june, 3)], [may, june, july]) == [(may, 1), (july, 2)]
    assert requested_months == [[may, june], [june, july], []]


def test_apply_late_rows_is_idempotent_and_matches_full_run(spark, frame, folder):
    def make_df(**values):
        return frame(
            SIDE_SCHEMA, *((None, key, value) for key, value in values.items())
        )

    source_df = make_df(
        healed=5, broken=5, still_failing=5, still_passing=5, untouched=5
    )
    on_time_df = make_df(broken=5, still_failing=1, still_passing=5, untouched=5)
    late_df = make_df(healed=5, broken=1, still_failing=1, still_passing=None, new=1)
    stored = StoredComparison(spark, MONTHLY_COMPARISON, folder)
    stored.first_run(source_df, on_time_df)

    outcomes = rows(stored.apply_late_rows(late_df), "key", "outcome")
    assert len(outcomes) == 5 and all(key == outcome for key, outcome in outcomes)
    files_before = list_data_files(folder)
    assert (
        rows(stored.apply_late_rows(late_df.orderBy("key")), "key", "outcome")
        == outcomes
    )
    assert list_data_files(folder) == files_before
    assert rows(stored.read()) == rows(
        reconcile(source_df, on_time_df.union(late_df), MONTHLY_COMPARISON)
    )


def test_overlapping_late_loads_preserve_duplicates_without_double_counting(
    spark, frame, folder
):
    source_df = frame(SIDE_SCHEMA, ("m", "a", 9))
    on_time_df = frame(SIDE_SCHEMA, ("m", "a", 1))
    first = frame(SIDE_SCHEMA, ("m", "a", 2), ("m", "a", 2), ("m", "b", 5))
    second = first.union(frame(SIDE_SCHEMA, ("m", "a", 2), ("m", "b", 1)))
    stored = StoredComparison(spark, MONTHLY_COMPARISON, folder)
    stored.first_run(source_df, on_time_df)

    for late_df, cumulative_df in (
        (first, first),
        (second, second),
        (first, second),
        (second, second),
    ):
        stored.apply_late_rows(late_df)
        assert rows(stored.read()) == rows(
            reconcile(source_df, on_time_df.union(cumulative_df), MONTHLY_COMPARISON)
        )

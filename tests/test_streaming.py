"""Streaming tests. Queries stop after each input batch and resume from their checkpoints."""

from datetime import date, datetime
from pathlib import Path

import pytest

from crossfoot import Comparison
from crossfoot.sources.call_log import CALL_SCHEMA
from crossfoot.streaming import ingest, live_tables
from crossfoot.streaming.arrivals import read_file_stream, replay_table
from tests.support import call, list_data_files, read_parquet_rows, rows

JUNE_1 = date(2026, 6, 1)
JUNE_2 = date(2026, 6, 2)
NIGHT = datetime(2026, 6, 3)
WEEKS_LATER = datetime(2026, 8, 3)


@pytest.fixture
def deliver(spark, frame, folder, settings):
    """Return a helper that appends rows to a named directory and reads it as a stream."""
    settings({"spark.sql.shuffle.partitions": "2"})

    def append_and_read_stream(name, schema, *records):
        frame(schema, *records).coalesce(1).write.mode("append").parquet(
            f"{folder}/{name}"
        )
        return read_file_stream(spark, f"{folder}/{name}", schema)

    return append_and_read_stream


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between writing output and committing."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_discrepancy_is_removed_when_resolved_and_can_reopen(deliver, folder):
    def run_batch(source_rows, target_rows):
        streams = (
            deliver("api", "key string, n string", *source_rows),
            deliver("warehouse", "key string, n int", *target_rows),
        )
        live_table = live_tables.open_discrepancies(
            *streams, Comparison(["key"], ["n"]), folder
        )
        return rows(live_table.wait(), "key", "presence", "diff")

    assert run_batch([(None, "5"), ("b", "1")], [("b", 1)]) == [
        (None, "source_only", None)
    ]
    assert run_batch([("b", "junk")], [(None, 5)]) == []
    assert run_batch([], [(None, 2)]) == [(None, "both", 2)]


def test_monthly_totals_deduplicate_reloaded_rows_and_replayed_batches(deliver, folder):
    def run_batch(*records):
        stream = deliver(
            "loads", "sid int, day date, units int, loaded_at timestamp_ntz", *records
        )
        return rows(
            live_tables.maintain_monthly_totals(
                stream, ["sid"], "day", ["units"], folder
            ).wait()
        )

    first_batch = [(1, JUNE_1, 3, NIGHT)] * 2 + [
        (None, JUNE_1, None, NIGHT),
        (1, None, 9, NIGHT),
    ]
    assert run_batch(*first_batch) == [(None, "2026-06", 1, None), (1, "2026-06", 1, 3)]

    delete_last_commit(f"{folder}/checkpoints/table")
    second_batch = [
        (1, JUNE_1, 3, WEEKS_LATER),
        (None, JUNE_1, None, WEEKS_LATER),
        (1, JUNE_2, 4, NIGHT),
    ]
    assert run_batch(*second_batch) == [
        (None, "2026-06", 1, None),
        (1, "2026-06", 2, 7),
    ]
    assert [row["units"] for row in read_parquet_rows(f"{folder}/quarantine")] == [9]


def test_latest_snapshot_ignores_late_rows_for_older_dates(deliver, folder):
    def run_batch(*records):
        stream = deliver(
            "days", "sid int, day date, rank int, loaded_at timestamp_ntz", *records
        )
        live_table = live_tables.maintain_latest_snapshot(
            stream, ["sid"], ["day", "loaded_at"], ["rank"], folder
        )
        return rows(live_table.wait(), "sid", "day", "rank")

    invalid_rows = [(None, JUNE_2, 1, NIGHT), (3, None, 1, NIGHT)]
    run_batch((1, JUNE_2, 5, NIGHT), (2, JUNE_2, 5, NIGHT), *invalid_rows)

    late_rows = [(1, JUNE_1, 9, WEEKS_LATER), (2, JUNE_2, None, WEEKS_LATER)]
    assert run_batch(*late_rows) == [(1, JUNE_2, 5), (2, JUNE_2, None)]


def test_hour_is_unhealthy_when_failure_rate_exceeds_20_percent(deliver, folder):
    def run_batch(*calls):
        live_table = live_tables.api_health(
            deliver("calls", CALL_SCHEMA, *calls), folder
        )
        return rows(
            live_table.wait(), "calls", "retries", "max_elapsed_ms", "unhealthy"
        )

    failed_call = call(0, transport_error="timeout", elapsed_ms=900)
    assert run_batch(failed_call, call(1, attempt=2), call(2), call(3)) == [
        (4, 1, 900, True)
    ]
    assert run_batch(failed_call, call(4)) == [(5, 1, 900, False)]


def test_ingests_responses_exactly_once(spark, deliver, folder):
    def run_batch(*calls):
        ingest.ingest_responses(
            deliver("calls", CALL_SCHEMA, *calls), folder
        ).awaitTermination()
        return rows(ingest.get_ingest_counts(spark, folder))

    page = call(1, {"data": ["a", "b"]})
    assert run_batch(page, page, call(2, "prose"), call(3, [])) == [
        (1, "keyword", 3, 1, 2)
    ]

    delete_last_commit(f"{folder}/checkpoints/ingest")
    failed_call = call(4, ["x"], transport_error="disconnect")
    assert run_batch(page, failed_call, call(5, ["c"])) == [(1, "keyword", 5, 2, 3)]
    (quarantined,) = read_parquet_rows(f"{folder}/responses/batch=0/status=quarantined")
    assert (quarantined["reason"], quarantined["body"]) == ("no_record_array", "prose")


@pytest.mark.parametrize(
    ("tasks", "limit", "expected"), [(1, 1 << 30, [2, 4, 4]), (5, 1, [2] * 5)]
)
def test_replay_table_writes_once_and_reads_in_bounded_batches(
    spark, folder, tasks, limit, expected
):
    df = spark.range(0, 10, 1, tasks)
    landing_dir = f"{folder}/landing"
    batch_sizes = []
    writer = replay_table(df, landing_dir, "id bigint", limit).writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    live_tables.start(writer, folder, "sizes", None).awaitTermination()
    files_before = list_data_files(landing_dir)
    replay_table(df, landing_dir, "id bigint")

    assert sorted(batch_sizes) == expected
    assert list_data_files(landing_dir) == files_before

import json
import socket
import threading
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crossfoot.plans import pulls
from crossfoot.plans.pulls import pull, make_field_extractor
from crossfoot.sources import call_log
from crossfoot.sources.call_log import CALL_SCHEMA, FetchPolicy
from crossfoot.storage import materialize, write_table
from tests.support import call, plan_text, rows

NO_WAIT = FetchPolicy(retry_wait_seconds=0)
REQUEST = {
    "request_id": 1,
    "account_id": 7,
    "feed": "keyword",
    "arguments": '{"shop": "s"}',
}
REQUEST_SCHEMA = "request_id bigint, account_id bigint, feed string, arguments string"


def audit_calls(calls, policy):
    return call_log.audit(call_log.trace_pages(call_log.parse_calls(calls), policy))


def error_with_cause(cause):
    error = RuntimeError("The client gave up")
    error.__cause__ = cause
    return error


def test_audit_reports_stop_reason_for_each_request(frame):
    full_page = {"body": [1, 2]}
    timeout = {"transport_error": "timeout"}
    page_with_total = {"body": {"total": 2, "data": [1, 2]}}
    slow_call = {"body": [], "elapsed_ms": 300_001}
    # Each case pairs a request's calls with its expected
    # (calls, pages, records, stop_reason, complete).
    cases = [
        ([timeout, timeout, {"body": [1]}, full_page], (3, 1, 1, "short_page", True)),
        ([timeout, timeout, timeout, full_page], (3, 0, 0, "failed", False)),
        ([{"transport_error": "denied"}, full_page], (1, 0, 0, "failed", False)),
        ([full_page, {"body": {"code": 9}, "page_no": 1}], (2, 1, 2, "failed", False)),
        ([full_page, {"body": [], "page_no": 2}], (1, 1, 2, "failed", False)),
        (
            [full_page | {"page_no": -1}, full_page | {"page_no": 1}],
            (0, 0, 0, "failed", False),
        ),
        ([full_page | {"page_size": None}], (1, 1, 2, "unpaged", True)),
        (
            [page_with_total, full_page | {"page_no": 1}],
            (1, 1, 2, "total_reached", True),
        ),
        ([{"body": {"total": 5, "data": [1]}}], (1, 1, 1, "short_page", False)),
        ([{"body": "being built"}], (1, 1, 0, "empty_page", False)),
        ([full_page | {"max_pages": 1}], (1, 1, 2, "page_cap", False)),
        ([slow_call], (1, 1, 0, "deadline", False)),
        ([slow_call | {"feed": "profit"}], (1, 1, 0, "empty_page", True)),
    ]
    calls = [
        call(request_id * 10 + call_index, request_id=request_id, **columns)
        for request_id, (request_calls, _) in enumerate(cases)
        for call_index, columns in enumerate(request_calls)
    ]
    policy = FetchPolicy(feed_deadlines_ms={"profit": None})
    audit = audit_calls(frame(CALL_SCHEMA, *calls[::-1], *calls), policy)

    actual = rows(
        audit, "request_id", "calls", "pages", "records", "stop_reason", "complete"
    )
    assert [row[1:] for row in sorted(actual)] == [expected for _, expected in cases]


def test_resume_skips_calls_persisted_before_crash(frame, folder):
    write_table(frame(CALL_SCHEMA, call(1, ["kept"])), f"{folder}/calls/wave_000000")

    def fake_api(requests):
        assert requests.isEmpty()
        return frame(CALL_SCHEMA)

    landed = pull(
        frame(REQUEST_SCHEMA, (1, 1, "keyword", "{}")), fake_api, NO_WAIT, folder
    )
    assert rows(landed.records, "record") == [('"kept"',)]


def test_resume_retries_only_unfinished_batch(frame, folder):
    requests = frame(REQUEST_SCHEMA, *((n, 1, "keyword", "{}") for n in range(20)))
    requested_batches = []

    def fake_api(batch):
        requested_batches.append(sorted(row.request_id for row in batch.collect()))
        if len(requested_batches) == 2:
            raise ConnectionError("the client has crashed")
        return frame(
            CALL_SCHEMA, *(call(n, [n], request_id=n) for n in requested_batches[-1])
        )

    with pytest.raises(ConnectionError):
        pull(requests, fake_api, NO_WAIT, folder)
    landed = pull(requests, fake_api, NO_WAIT, folder, batch_requests=7)

    assert requested_batches == [
        list(range(*bounds)) for bounds in ((0, 8), (8, 20), (8, 15), (15, 20))
    ]
    assert sorted(int(text) for (text,) in rows(landed.records, "record")) == list(
        range(20)
    )


def test_batches_use_partition_pruning_without_recomputing_input(spark, frame):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_and_halve(number):
        udf_calls.add(1)
        return number // 2

    batches = pulls._split_into_batches(
        spark.range(60).select(count_and_halve("id").alias("request_id")), 10
    )
    udf_calls_before = udf_calls.value
    ids_per_batch = [
        sorted(row.request_id for row in batch.collect()) for batch in batches
    ]

    id_ranges = ((0, 8), (8, 18), (18, 28), (28, 30))
    assert ids_per_batch == [sorted([*range(*bounds)] * 2) for bounds in id_ranges]
    assert udf_calls.value == udf_calls_before
    assert "PartitionFilters: [isnotnull(" in plan_text(batches[1])


def test_requests_are_batched_by_account_regardless_of_request_id(frame, folder):
    requests = frame(REQUEST_SCHEMA, *((n, n % 3, "keyword", "{}") for n in range(12)))
    requested_batches = []

    def fake_api(batch):
        requested_batches.append(
            sorted((row.account_id, row.request_id) for row in batch.collect())
        )
        return frame(CALL_SCHEMA)

    pull(requests, fake_api, NO_WAIT, folder, batch_requests=4)
    assert requested_batches == [
        [(account, n) for n in range(account, 12, 3)] for account in range(3)
    ]


def test_landing_selected_fields_does_not_materialize_or_shuffle_bodies(
    spark, frame, folder, monkeypatch
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(pulls, "materialize", spy_materialize)
    copy_index = F.explode(
        F.sequence(F.lit(1), F.lit(spark.sparkContext.defaultParallelism))
    )
    log_df = frame(CALL_SCHEMA, call(1, [{"n": 1, "wide": "x"}])).withColumn(
        "copy", copy_index
    )
    write_table(log_df.drop("copy"), f"{folder}/log", max_file_rows=1)
    calls = spark.read.parquet(f"{folder}/log")
    landed = pulls.land_records(
        calls, NO_WAIT, f"{folder}/records", make_field_extractor(["n"])
    )

    assert rows(landed.records, "n") == [("1",)]
    assert "Exchange" not in plan_text(materialized_dfs[0])
    assert not any(
        word in materialized_dfs[0].schema.simpleString()
        for word in ("body", "variant", "wide")
    )

"""Land records from API responses, along with an audit of each request's stop reason."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossfoot.frames import Transform, has_columns, repartition_if_few_files
from crossfoot.functions.variants import with_parsed_json
from crossfoot.operators import responses
from crossfoot.operators.joins import lookup_join
from crossfoot.operators.ordering import with_row_number
from crossfoot.sinks.keyed_table import KeyedTable
from crossfoot.sources import call_log
from crossfoot.sources.call_log import FetchPolicy
from crossfoot.storage import (
    list_committed_subfolders,
    materialize,
    save_table,
    stage,
    write_table,
)

logger = logging.getLogger(__name__)

# Batches start small so an early client crash loses little work, then grow to the maximum size.
FIRST_BATCH_REQUESTS = 8
BATCH_GROWTH = 8
BATCH_REQUESTS = 5_000
_BATCH = "_pull_batch"


@dataclass(frozen=True)
class PullResult:
    """The landed ``records`` and the audit of the ``requests`` that produced them."""

    records: DataFrame
    requests: DataFrame


def unpack_json(answers: DataFrame) -> DataFrame:
    """Unpack responses, keeping each record as a JSON string with its lineage metadata.

    An unpack transform adds two columns to parsed responses: ``unpacked``, an array with a struct
    per record, and ``origin``, a struct of the columns shared by all records in a response.
    """
    annotated_records = responses.json_record_array()
    records = F.transform(
        annotated_records,
        lambda record: record.dropFields("record_type", "field_count"),
    )
    origin = F.struct("request_id", "page_no", "response_id", "feed")
    return answers.withColumns({"origin": origin, "unpacked": records})


def make_field_extractor(
    fields: Sequence[str] | Mapping[str, str],
    request_columns: Mapping[str, Column] | None = None,
) -> Transform:
    """Build an unpack transform that extracts only ``fields``, as string columns.

    ``request_columns`` adds columns derived from the API call, whose arguments are available in
    the variant column ``request``.
    """
    extra_columns = [
        value.alias(name) for name, value in (request_columns or {}).items()
    ]

    def unpack(answers: DataFrame) -> DataFrame:
        origin = F.struct("request_id", "response_id", "account_id", *extra_columns)
        with_request = with_parsed_json(answers, "request", F.col("arguments"))
        output_columns = {"origin": origin, "unpacked": responses.field_array(fields)}
        return with_request.withColumns(output_columns).drop("request")

    return unpack


def land_records(
    calls: DataFrame, policy: FetchPolicy, path: str, unpack: Transform
) -> PullResult:
    """Extract the delivered records from a call log with ``unpack`` and write them to ``path``.

    Each response body is parsed once, map-side, and only the extracted data is passed downstream.
    """
    parsed_calls = call_log.replace_bodies_with_counts(
        unpack(call_log.parse_calls(repartition_if_few_files(calls))), policy
    )
    indexed_calls = materialize(
        parsed_calls.withColumn("copy", F.monotonically_increasing_id())
    )
    pages = materialize(call_log.trace_pages(indexed_calls, policy))
    deduplicated_ids = indexed_calls.groupBy("response_id").agg(
        F.min("copy").alias("copy")
    )
    delivered_ids = deduplicated_ids.join(
        call_log.get_delivered_response_ids(pages), "response_id", "left_semi"
    )
    records = indexed_calls.join(delivered_ids, "copy", "left_semi").select(
        "origin.*", F.inline("unpacked")
    )
    return PullResult(save_table(records, path), call_log.audit(pages))


def pull(
    requests: DataFrame,
    call_api: Transform,
    policy: FetchPolicy,
    folder: str,
    *,
    unpack: Transform = unpack_json,
    batch_requests: int = BATCH_REQUESTS,
) -> PullResult:
    """Fetch the requests not yet recorded as finished in ``folder`` and land their records.

    Raw calls are stored batch by batch before any processing. A restart first lands the stored
    calls, then fetches only the requests that are new, failed or timed out.

    Args:
        call_api: Executes requests and returns their call log, like ``paging.fetch_calls``.
        batch_requests: Maximum requests per batch. A crash loses at most one batch of calls.
    """
    if batch_requests < 1:
        raise ValueError("A batch holds at least one request")
    spark = requests.sparkSession
    schema = StructType.fromDDL(call_log.AUDIT_SCHEMA)
    audit_table = KeyedTable(spark, f"{folder}/requests", schema, ["request_id"])

    def land_pending_batches() -> int:
        """Land pending batches under the latest one's name and return the stored batch count."""
        stored = list_committed_subfolders(spark, f"{folder}/calls")
        pending = list(
            takewhile(lambda name: not audit_table.has_change(name), reversed(stored))
        )
        if pending:
            paths = (f"{folder}/calls/{name}" for name in pending)
            calls = spark.read.schema(call_log.CALL_SCHEMA).parquet(*paths)
            landed = land_records(
                calls, policy, f"{folder}/records/{pending[0]}", unpack
            )
            audit_table.upsert(landed.requests, change_id=pending[0])
        return len(stored)

    if stored_batch_count := land_pending_batches():
        finished = audit_table.read().filter(
            ~F.col("stop_reason").isin(*call_log.FAILED_OUTCOMES)
        )
        requests = lookup_join(
            requests, finished.select("request_id"), ["request_id"], "left_anti"
        )
    batches = _split_into_batches(requests, batch_requests) or (
        [] if stored_batch_count else [requests]
    )
    for batch_id, batch in enumerate(batches, start=stored_batch_count):
        logger.info("Fetching batch %d into %s", batch_id, folder)
        write_table(call_api(batch), f"{folder}/calls/wave_{batch_id:06d}")
    land_pending_batches()
    return PullResult(
        spark.read.parquet(f"{folder}/records", recursiveFileLookup=True),
        audit_table.read(),
    )


def _split_into_batches(requests: DataFrame, largest: int) -> list[DataFrame]:
    """Split requests, ordered by account and ID, into batches that grow to size ``largest``.

    An API session lasts for one batch, so an account's requests are kept together to reuse it.
    Requests are staged once, partitioned by batch, so each batch reads only its own rows.
    """
    batch_starts = [1]
    batch_size = FIRST_BATCH_REQUESTS
    while batch_size < largest:
        batch_starts.append(batch_starts[-1] + batch_size)
        batch_size *= BATCH_GROWTH
    ramp_up_increments = (
        F.expr(f"int(place >= {start})") for start in batch_starts[1:]
    )
    batch_id = sum(
        ramp_up_increments,
        F.expr(f"greatest(place - {batch_starts[-1]}, 0) div {largest}"),
    )
    account = F.min("account_id" if has_columns(requests, "account_id") else F.lit(0))
    request_accounts = requests.groupBy("request_id").agg(account.alias("account_id"))
    ranked = with_row_number(request_accounts, [], ["account_id", "request_id"])
    batch_assignments = ranked.select("request_id", batch_id.alias(_BATCH))
    (last_batch_id,) = batch_assignments.agg(F.max(_BATCH)).first()
    if not last_batch_id:
        return [] if last_batch_id is None else [requests]
    batched_requests = lookup_join(
        requests, batch_assignments, ["request_id"], nulls_match=True
    )
    staged = stage(batched_requests.hint("rebalance", _BATCH), [_BATCH])
    return [
        staged.filter(F.col(_BATCH) == n).drop(_BATCH) for n in range(last_batch_id + 1)
    ]

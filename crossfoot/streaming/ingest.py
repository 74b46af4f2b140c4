"""Streaming ingestion of API responses into a records table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crossfoot.frames import union_all
from crossfoot.operators import responses
from crossfoot.storage import materialize, read_table, write_table
from crossfoot.streaming.live_tables import start

_LINEAGE_COLUMNS = ("response_id", "request_id", "feed")
RECORD_SCHEMA = (
    "response_id bigint, request_id bigint, feed string, record_no int, record string"
)
RESPONSE_SCHEMA = "response_id bigint, request_id bigint, feed string, reason string, body string, status string"


def ingest_responses(
    responses_df: DataFrame, base_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each new response's records to ``records`` and log the response in ``responses``.

    A response with a transport error or without a record array is logged under
    ``status=quarantined``, with the reason and its body. Each micro-batch overwrites its own
    partition of both tables, so replaying a batch after a crash is idempotent.
    """
    selected_df = responses_df.select(
        *_LINEAGE_COLUMNS, "transport_error", "structured_body", "text_body"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = _validate_responses(materialize(batch_df)).persist()
        try:
            write_table(
                _extract_records(validated_df), f"{base_path}/records/batch={batch_id}"
            )
            write_table(
                _build_response_log(validated_df),
                f"{base_path}/responses/batch={batch_id}",
                ["status"],
            )
        finally:
            validated_df.unpersist()

    writer = responses.deduplicate_responses(selected_df).writeStream.foreachBatch(
        write_batch
    )
    return start(writer, base_path, "ingest", trigger_interval)


def get_ingest_counts(spark: SparkSession, base_path: str) -> DataFrame:
    """Count the stored responses, quarantined responses and records per request and feed."""
    combined_df = union_all(
        [
            read_table(spark, f"{base_path}/responses", RESPONSE_SCHEMA),
            read_table(spark, f"{base_path}/records", RECORD_SCHEMA),
        ]
    )
    return combined_df.groupBy("request_id", "feed").agg(
        F.count("status").alias("response_count"),
        F.count("reason").alias("quarantined_count"),
        F.count("record_no").alias("record_count"),
    )


def _validate_responses(responses_df: DataFrame) -> DataFrame:
    parsed_df = responses.parse_envelopes(responses.decode(responses_df))
    reason = F.coalesce(
        "transport_error", F.when(F.isnull("records"), "no_record_array")
    )
    payload_columns = ("body", "records", "records_path", "record_texts")
    return parsed_df.select(*_LINEAGE_COLUMNS, reason.alias("reason"), *payload_columns)


def _extract_records(validated_df: DataFrame) -> DataFrame:
    records_df = responses.explode_json_records(
        validated_df.filter(F.isnull("reason")), _LINEAGE_COLUMNS
    )
    return records_df.select(*_LINEAGE_COLUMNS, "record_no", "record")


def _build_response_log(validated_df: DataFrame) -> DataFrame:
    is_quarantined = F.isnotnull("reason")
    return validated_df.select(
        *_LINEAGE_COLUMNS,
        "reason",
        F.when(is_quarantined, F.col("body")).alias("body"),
        F.when(is_quarantined, "quarantined").otherwise("unpacked").alias("status"),
    )

"""Jobs that audit raw API calls, decode their responses and extract records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.frames import create_literal_df, repartition_if_few_files, union_all
from crossfoot.jobs.marketplace import FETCH_POLICY
from crossfoot.operators import responses
from crossfoot.plans.pulls import BATCH_REQUESTS, pull
from crossfoot.plans.record_tables import RecordTable, store_record_tables
from crossfoot.sources import call_log
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import materialize, resolve_output_folder


def fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit pagination progress, stop reason and completeness for each report request."""
    parsed_df = call_log.parse_calls(
        repartition_if_few_files(_read_report_calls(spark, data_dir))
    )
    return call_log.audit(call_log.trace_pages(parsed_df, FETCH_POLICY)).drop("feed")


def response_decoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each response into one payload: structured content, JSON text or plain text."""
    decoded_df = responses.describe_payloads(
        _deduplicate_then_decode(_read_calls(spark, data_dir))
    )
    metadata_columns = ("origin", "payload_type", "entry_count")
    return decoded_df.selectExpr("response_id", *metadata_columns, "body AS payload")


def response_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a success, transport failure, or transient or permanent error."""
    classified_df = responses.classify_responses(
        _decode_then_deduplicate(_read_calls(spark, data_dir))
    )
    return classified_df.select("response_id", "status", "diagnostic").distinct()


def declared_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the total row count declared in each response."""
    parsed_df = responses.parse_envelopes(
        _decode_then_deduplicate(_read_calls(spark, data_dir))
    )
    return parsed_df.select("response_id", "request_id", "declared_total").distinct()


def record_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into one row per record, regardless of envelope format."""
    parsed_df = responses.parse_envelopes(
        _deduplicate_then_decode(_read_calls(spark, data_dir))
    )
    return responses.explode_json_records(parsed_df, ["response_id"], bare_objects=True)


def record_flattening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every record into dotted field paths with typed values."""
    return responses.flatten(
        _extract_records(_read_calls(spark, data_dir), ["response_id"])
    )


def feed_table(
    spark: SparkSession,
    data_dir: str,
    feed: str = "search_term",
    fields: Sequence[str] = (),
    max_columns: int = responses.MAX_TABLE_COLUMNS,
) -> DataFrame:
    """Convert one feed's records to a table with one string column per field path.

    If ``fields`` is given, extract only those dotted paths, regardless of how many others exist.
    """
    records_df = _extract_records(
        _read_calls(spark, data_dir).filter(F.col("feed") == feed), ["response_id"]
    )
    if fields:
        return responses.extract_fields(records_df, fields)
    return responses.records_to_table(materialize(records_df), max_columns)


def typed_record_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_paths: int = responses.MAX_TABLE_COLUMNS,
) -> DataFrame:
    """Write one table per feed with an inferred schema and return the shop and bid fields."""
    records_df = _extract_records(_read_calls(spark, data_dir), ["response_id", "feed"])
    feed_tables = store_record_tables(
        records_df, resolve_output_folder(spark, output_dir, "records"), max_paths
    )
    empty_table = RecordTable(
        create_literal_df(spark, [], records_df.drop("record").schema), {}
    )
    return union_all(
        table.rows.select(
            "response_id",
            "record_no",
            "feed",
            table.text("sid").alias("sid"),
            table.typed("sids", "array<bigint>").alias("sids"),
            table.typed("asins", "array<string>", "sid").alias("asin_sids"),
            table.typed("category.label", "string").alias("category_label"),
            table.typed("category.featured", "boolean").alias("category_featured"),
            table.typed("bidding.top.percentage", "bigint").alias("top_percentage"),
            table.typed("bidding.adjustments", "array<bigint>", "percentage").alias(
                "adjustment_percentages"
            ),
        )
        for table in feed_tables.values() or [empty_table]
    )


def record_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's schema and flag fields that are missing or have inconsistent types."""
    return responses.profile_schema(
        _extract_records(_read_calls(spark, data_dir), ["feed"]), "feed"
    )


def _read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetTables(spark, data_dir)["api_responses"]


def _read_report_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_calls(spark, data_dir).filter(F.col("feed") != "shop_list")


def _decode_then_deduplicate(calls_df: DataFrame) -> DataFrame:
    """Decode only; the caller deduplicates, which is cheaper on results much smaller than bodies."""
    return responses.decode(repartition_if_few_files(calls_df))


def _deduplicate_then_decode(calls_df: DataFrame) -> DataFrame:
    return responses.decode(responses.deduplicate_responses(calls_df))


def _extract_records(calls_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    return responses.explode_records(
        responses.parse_envelopes(_deduplicate_then_decode(calls_df)), keep_columns
    )

"""Streaming checks, backfilled from the stored tables.

Each job writes its source table to its ``arrivals`` folder and reads that folder as a stream.
Files added later are picked up by the next run with the same ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.functions.numbers import cast_amounts_to_double
from crossfoot.jobs import marketplace as market
from crossfoot.jobs.marketplace import MONTHLY_SALES
from crossfoot.jobs.schemas import TABLE_SCHEMAS
from crossfoot.sources.tables import ParquetTables
from crossfoot.storage import resolve_output_folder
from crossfoot.streaming import ingest, live_tables
from crossfoot.streaming.arrivals import BYTES_PER_BATCH, replay_table


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Ingest records from incoming responses exactly once and return counts per request."""
    folder = resolve_output_folder(spark, output_dir, "ingest")
    calls_stream = _replay_as_stream(
        spark, data_dir, "api_responses", folder, bytes_per_batch
    )
    ingest.ingest_responses(calls_stream, folder).awaitTermination()
    return ingest.get_ingest_counts(spark, folder)


def stream_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain open sales discrepancies as source and target rows arrive."""
    folder = resolve_output_folder(spark, output_dir, "open_discrepancies")
    streams = {
        name: _replay_as_stream(spark, data_dir, name, folder, bytes_per_batch)
        for name in ("api_profit_rows", "wh_settlement")
    }
    source_and_target = market.load_profit_sides(streams)
    discrepancies_df = live_tables.open_discrepancies(
        *source_and_target, MONTHLY_SALES, folder
    ).wait()
    output_columns = (
        *MONTHLY_SALES.keys,
        "source_value",
        "target_value",
        "presence",
        "diff",
    )
    return cast_amounts_to_double(discrepancies_df).select(*output_columns)


def stream_settlement_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain monthly settlement totals per shop and SKU, ignoring duplicate loads."""
    folder = resolve_output_folder(spark, output_dir, "settlement_totals")
    settlements_stream = _replay_as_stream(
        spark, data_dir, "wh_settlement", folder, bytes_per_batch
    )
    metrics = list(market.PROFIT_METRICS.values())
    live_table = live_tables.maintain_monthly_totals(
        settlements_stream, ["sid", "msku"], "settlement_date", metrics, folder
    )
    return live_table.wait()


def stream_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Maintain each product's latest rank, rating and review count from out-of-order daily rows."""
    folder = resolve_output_folder(spark, output_dir, "snapshot")
    traffic_stream = _replay_as_stream(
        spark, data_dir, "wh_traffic", folder, bytes_per_batch
    )
    metrics = list(market.TRAFFIC_SNAPSHOT_METRICS.values())
    live_table = live_tables.maintain_latest_snapshot(
        traffic_stream, ["sid", "asin"], market.TRAFFIC_ORDER_COLUMNS, metrics, folder
    )
    return live_table.wait().drop("loaded_at")


def stream_api_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Monitor calls, errors, retries and latency per feed and hour during an API pull."""
    folder = resolve_output_folder(spark, output_dir, "api_health")
    calls_stream = _replay_as_stream(
        spark, data_dir, "api_responses", folder, bytes_per_batch
    )
    return live_tables.api_health(calls_stream, folder).wait()


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    folder: str,
    bytes_per_batch: int,
) -> DataFrame:
    history_df = ParquetTables(spark, data_dir)[table_name]
    return replay_table(
        history_df,
        f"{folder}/arrivals/{table_name}",
        TABLE_SCHEMAS[table_name],
        bytes_per_batch,
    )

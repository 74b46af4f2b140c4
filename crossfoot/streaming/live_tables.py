"""Streaming aggregations that upsert their latest results into keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from crossfoot.frames import create_literal_df
from crossfoot.functions.dates import hour_start, to_month
from crossfoot.operators import compare, rollups
from crossfoot.operators.compare import Comparison
from crossfoot.operators.exact_sums import IS_WIDE, PART_COLUMNS
from crossfoot.operators.joins import lookup_join
from crossfoot.sinks.keyed_table import KeyedTable
from crossfoot.storage import materialize


@dataclass(frozen=True)
class LiveTable:
    """A keyed table and the streaming queries that update it."""

    table: KeyedTable
    queries: Sequence[StreamingQuery]

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate, then return the table's contents."""
        for query in self.queries:
            query.awaitTermination()
        return self.table.read()


def open_discrepancies(
    source_df: DataFrame,
    target_df: DataFrame,
    comparison: Comparison,
    base_path: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain metric details for keys that currently fail, deleting rows once they reconcile.

    Both streams feed one running sum per key, so no rows are buffered for a stream-stream join.
    Sums of wide values are split into partial sums. A micro-batch contains only the partial sums
    that changed, so they are persisted in ``parts``.
    """
    if comparison.metric_keys or comparison.scope:
        raise ValueError("A live comparison has one grain and no scope")
    spark = source_df.sparkSession
    keys = list(comparison.keys)
    sums_df = compare.sum_both_sides(
        *compare.conform_sides(source_df, target_df, comparison), comparison
    )

    def build_details(parts_df: DataFrame, all_plain: bool) -> DataFrame:
        aligned_df = compare.align_parts(parts_df, comparison, all_plain=all_plain)
        return compare.metric_details(aligned_df, comparison)

    schema = build_details(
        create_literal_df(spark, [], sums_df.schema), all_plain=True
    ).schema
    table = KeyedTable(spark, f"{base_path}/table", schema, [*keys, "metric"])
    parts_table = KeyedTable(
        spark, f"{base_path}/parts", sums_df.schema, [*keys, *PART_COLUMNS]
    )

    def upsert(changes_df: DataFrame, change_id: str) -> None:
        changes_df = materialize(changes_df)
        wide_df = changes_df.filter(IS_WIDE)
        if not (all_plain := wide_df.isEmpty()):
            parts_table.upsert(wide_df, change_id=change_id)
            parts_table.expire()
            stored_parts_df = parts_table.read()
            if keys:
                stored_parts_df = lookup_join(
                    stored_parts_df, wide_df, keys, "left_semi", nulls_match=True
                )
            changes_df = changes_df.filter(f"NOT ({IS_WIDE})").unionByName(
                stored_parts_df
            )
        table.upsert(
            build_details(changes_df, all_plain),
            remove=F.col("passed"),
            change_id=change_id,
        )

    return _start_upsert_stream(sums_df, table, upsert, base_path, trigger_interval)


def maintain_monthly_totals(
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    metrics: Sequence[str],
    base_path: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain ``row_count`` and metric sums per key and ``report_month``.

    Rows are deduplicated on all columns except ``loaded_at``. Rows with a null date are written
    to ``quarantine``.
    """
    dedup_columns = [name for name in df.columns if name != "loaded_at"]
    totals_df = (
        df.filter(F.isnotnull(date_column))
        .select(*dedup_columns)
        .dropDuplicates(dedup_columns)
        .groupBy(*keys, to_month(date_column).alias("report_month"))
        .agg(F.count("*").alias("row_count"), *rollups.sums(metrics))
    )
    quarantine_writer = df.filter(F.isnull(date_column)).writeStream.format("parquet")
    quarantine_query = start(
        quarantine_writer.option("path", f"{base_path}/quarantine"),
        base_path,
        "quarantine",
        trigger_interval,
    )
    live_table = maintain_aggregate(
        totals_df, [*keys, "report_month"], base_path, trigger_interval
    )
    return LiveTable(live_table.table, [*live_table.queries, quarantine_query])


def maintain_latest_snapshot(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    state_columns: Sequence[str],
    base_path: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Maintain the latest state per key, ignoring late-arriving rows for older dates."""
    valid_df = df.dropna(subset=[*keys, order_columns[0]])
    return maintain_aggregate(
        rollups.aggregate_states_and_flows(
            valid_df, keys, order_columns, state_columns
        ),
        keys,
        base_path,
        trigger_interval,
    )


def api_health(
    responses_df: DataFrame, base_path: str, trigger_interval: str | None = None
) -> LiveTable:
    """Maintain call, error, retry and latency metrics per feed and hour.

    An hour is ``unhealthy`` when its transport error rate exceeds 20%.
    """
    required_columns = (
        "response_id",
        "feed",
        "received_at",
        "attempt",
        "elapsed_ms",
        "transport_error",
    )
    hourly_df = (
        responses_df.select(*required_columns)
        .dropDuplicates(["response_id"])
        .groupBy("feed", hour_start("received_at").alias("hour_start"))
        .agg(
            F.count("*").alias("calls"),
            F.count("transport_error").alias("transport_errors"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.avg("elapsed_ms").alias("mean_elapsed_ms"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
        .withColumn("unhealthy", F.col("transport_errors") * 5 > F.col("calls"))
    )
    return maintain_aggregate(
        hourly_df, ["feed", "hour_start"], base_path, trigger_interval
    )


def maintain_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    base_path: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Upsert a streaming aggregate's changed rows into ``table``, exactly once per micro-batch."""
    table = KeyedTable(
        aggregate_df.sparkSession, f"{base_path}/table", aggregate_df.schema, keys
    )
    return _start_upsert_stream(
        aggregate_df, table, table.upsert, base_path, trigger_interval
    )


def start(
    writer: DataStreamWriter,
    base_path: str,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``, or ``availableNow`` if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{base_path}/checkpoints/{checkpoint_name}"
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def _start_upsert_stream(
    aggregate_df: DataFrame,
    table: KeyedTable,
    upsert: Callable,
    base_path: str,
    trigger_interval: str | None,
) -> LiveTable:
    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        change_id = f"batch_{batch_id}"
        if table.has_change(change_id):
            # A replayed batch must still be computed, or its state would not be committed.
            changes_df.write.format("noop").mode("append").save()
        else:
            upsert(changes_df, change_id=change_id)
            table.expire()

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return LiveTable(table, [start(writer, base_path, "table", trigger_interval)])

"""Publish run results to the teams' trackers and maintain the run history."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossfoot.frames import union_all
from crossfoot.operators.trackers import (
    SLOT_ADDRESS,
    match_slots_for_all_teams,
    result_text,
    get_slot_addresses,
)
from crossfoot.sinks.keyed_table import KeyedTable
from crossfoot.storage import is_committed, materialize, save_table

logger = logging.getLogger(__name__)

SLOT_SCHEMA = (
    "tracker_sheet_id bigint, tracker_cell string, "
    "saved_at timestamp_ntz, log_sheet_id bigint, log_row_no int, result_text string"
)


def overwrite_by_run(df: DataFrame, run_ids: DataFrame, folder: str) -> DataFrame:
    """Replace the stored rows for ``run_ids`` with ``df`` and return the updated table.

    ``run_ids`` contains only the column that identifies a run. The table is not partitioned by run
    because that would create too many directories, and a single run can be very large.
    """
    table = KeyedTable(
        df.sparkSession, folder, df.schema, run_ids.columns, unique=False
    )
    table.replace(run_ids, df)
    return table.read()


def store_mapping(mapping: DataFrame, run_ids: DataFrame, folder: str) -> DataFrame:
    """Store the log-row-to-slot mapping and the unmatched reports, and log the match counts."""
    stored = overwrite_by_run(mapping, run_ids, f"{folder}/mapping")
    _store_unmatched(stored, run_ids, folder)
    _log_matches(stored, folder)
    return stored


def publish(mapping: DataFrame, slots: DataFrame, folder: str) -> DataFrame:
    """Upsert matched log rows into the slot table and return all slots, including empty ones.

    Each slot keeps the result with the latest ``saved_at``, so publishing is idempotent and runs
    can arrive in any order. Only new slots and those with a newer or corrected result are written.
    """
    table = get_slot_table(mapping.sparkSession, folder)
    incoming = mapping.filter("matched").select(
        *SLOT_ADDRESS,
        "saved_at",
        F.col("sheet_id").alias("log_sheet_id"),
        F.col("row_no").alias("log_row_no"),
        result_text().alias("result_text"),
    )
    stored = table.read().withColumn("stored", F.lit(True))
    candidates = union_all([stored, incoming, get_slot_addresses(slots)])
    is_incoming = F.isnull("stored").alias("offered")
    result = F.struct("saved_at", "log_sheet_id", "log_row_no", "result_text")
    latest_result = F.max_by(
        result, F.struct("saved_at", "log_sheet_id", "log_row_no", is_incoming, result)
    )
    latest_per_slot = candidates.groupBy(*SLOT_ADDRESS).agg(
        latest_result.alias("winner"),
        F.max(F.when(F.col("stored"), result)).alias("before"),
    )
    table.upsert(
        latest_per_slot.filter("NOT winner <=> before").select(
            *SLOT_ADDRESS, "winner.*"
        )
    )
    _store_unmatched(mapping, mapping.select("sheet_id"), folder)
    return table.read()


def publish_run(
    log_rows: DataFrame,
    slots: DataFrame,
    misspellings: Mapping[str, str],
    run_folder: str,
    folder: str,
) -> DataFrame:
    """Publish one run's results to the matching slots of every team.

    The mapping, including ``result_text``, is written last to the run's folder, then read back and
    returned. Nothing is written if a committed mapping already contains all of its rows.
    """
    spark = log_rows.sparkSession
    path = f"{run_folder}/tracker_mapping"
    mapping = match_slots_for_all_teams(log_rows, materialize(slots), misspellings)
    mapping = materialize(
        mapping.withColumn("result_text", F.when(mapping.matched, result_text()))
    )
    if (
        is_committed(spark, path)
        and mapping.exceptAll(spark.read.parquet(path)).isEmpty()
    ):
        return spark.read.parquet(path)
    publish(mapping, slots.limit(0), folder)
    stored = save_table(mapping, path)
    _log_matches(stored, folder)
    return stored


def get_slot_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the slot table that ``publish`` maintains under ``folder``."""
    return KeyedTable(
        spark, f"{folder}/slots", StructType.fromDDL(SLOT_SCHEMA), SLOT_ADDRESS
    )


def _store_unmatched(mapping: DataFrame, run_ids: DataFrame, folder: str) -> None:
    unmatched = mapping.filter("NOT matched").select(
        "sheet_id", "row_no", "team_id", "report_file"
    )
    overwrite_by_run(unmatched, run_ids, f"{folder}/unmatched")


def _log_matches(mapping: DataFrame, folder: str) -> None:
    matched_count, unmatched_count = mapping.agg(
        F.count_if("matched"), F.count_if(~F.col("matched"))
    ).first()
    logger.info(
        "%d reports matched a slot, %d are in %s/unmatched",
        matched_count,
        unmatched_count,
        folder,
    )

"""Read a landing folder as a stream, in micro-batches of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crossfoot.storage import is_committed, size_in_bytes, write_table

BYTES_PER_BATCH = 1 << 30
ROWS_PER_FILE = 1_000_000
MIN_HISTORY_FILES = 3


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders with an explicit schema.

    Each micro-batch reads up to ``bytes_per_batch``, but always at least one file. This also bounds
    how many duplicates of a row a single task can receive during streaming deduplication.
    """
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def replay_table(
    history_df: DataFrame,
    folder: str,
    schema: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Write historical data to ``folder`` and replay it as a stream.

    Use this to backfill a new job before live files arrive in the same folder. More history means
    more micro-batches, not larger ones, and on the first run even a small backfill spans several.
    History that is already committed is not rewritten, so a restart does not deliver it twice.
    """
    spark = history_df.sparkSession
    history_path = f"{folder}/history"
    if not is_committed(spark, history_path):
        rows_per_file = min(
            ROWS_PER_FILE, math.ceil(history_df.count() / MIN_HISTORY_FILES)
        )
        write_table(
            history_df.to(StructType.fromDDL(schema)),
            history_path,
            max_file_rows=rows_per_file,
        )
        bytes_per_batch = min(
            bytes_per_batch, size_in_bytes(spark, history_path) // 2 + 1
        )
    return read_file_stream(spark, folder, schema, bytes_per_batch)

"""Tables and checkpoints on shared storage, so that results survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from crossfoot.frames import create_literal_df
from crossfoot.local import ensure_local_checkpoint_dir

CHECKPOINT_SETTING = "spark.checkpoint.dir"
COMMIT_MARKER = "_SUCCESS"
# File name prefix of every data file that this library writes.
FILE_PREFIX = "part-crossfoot"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only for local sessions.
    """
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if not folder:
        ensure_local_checkpoint_dir(spark.sparkContext)
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/crossfoot/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(
    spark: SparkSession, base_folder: str | None, job_name: str
) -> str:
    """Return the job's subfolder of ``base_folder`` if given, otherwise a new shared path."""
    return (
        f"{base_folder.rstrip('/')}/{job_name}"
        if base_folder
        else new_shared_path(spark, job_name)
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so that downstream steps do not recompute it."""
    spark = frame.sparkSession
    shared_folder = get_shared_folder(spark)
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if not checkpoint_dir or urlsplit(shared_folder).path not in checkpoint_dir:
        spark.sparkContext.setCheckpointDir(shared_folder)
    return frame.checkpoint()


def stage(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table that is deleted when Spark exits.

    A checkpoint inherits its plan's size estimate, while a table gives Spark the true size. Use it
    in loops, where estimates compound, and for a result that may be small enough to broadcast.
    """
    path = new_shared_path(frame.sparkSession, "stage")
    staged_df = save_table(frame, path, partition_by)
    fs, hadoop_path = resolve_hadoop_path(frame.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return staged_df


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    max_file_rows: int | None = None,
) -> None:
    """Write a DataFrame as a Parquet table, overwriting any previous version.

    Raises ``FileExistsError`` if the folder contains files that this library did not write.
    """
    write_options = {"maxRecordsPerFile": max_file_rows} if max_file_rows else {}
    _build_writer(frame, path, partition_by, "static").options(**write_options).parquet(
        path
    )


def replace_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in the DataFrame (dynamic partition overwrite)."""
    _build_writer(frame, path, partition_by, "dynamic").parquet(path)


def save_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table and return a DataFrame that reads it back."""
    write_table(frame, path, partition_by)
    return read_table(frame.sparkSession, path, frame.schema)


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a table with the given schema, or return an empty DataFrame if it does not exist."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not exists(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file with the given content and return its fully qualified URI."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can read."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files in a folder and its subfolders."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the commit marker of a completed write."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def list_committed_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the subfolders that have a commit marker."""
    markers = _glob(spark, f"{_escape_glob(path)}/*/{COMMIT_MARKER}")
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _build_writer(
    frame: DataFrame, path: str, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    path_exists = exists(frame.sparkSession, path)
    if path_exists and not _is_own_table(frame.sparkSession, path, partition_by):
        raise FileExistsError(f"{path} holds files that this library did not write")
    writer = (
        frame.write.mode("overwrite" if path_exists else "errorifexists")
        .option("partitionOverwriteMode", overwrite_mode)
        .option("mapreduce.output.basename", FILE_PREFIX)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )
    return writer.partitionBy(*partition_by) if partition_by else writer


def _is_own_table(spark: SparkSession, path: str, partition_by: Sequence[str]) -> bool:
    """Return whether a folder has only the expected partitions and this library's data files."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    parent_glob = _escape_glob(path)
    for expected_glob in (*(f"{name}=*" for name in partition_by), f"{FILE_PREFIX}-*"):
        if len(_glob(spark, f"{parent_glob}/[!_.]*")) != len(
            _glob(spark, f"{parent_glob}/{expected_glob}")
        ):
            return False
        parent_glob = f"{parent_glob}/{expected_glob}"
    return fs.getFileStatus(hadoop_path).isDirectory()


def _glob(spark: SparkSession, pattern: str) -> Sequence:
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []


def _escape_glob(path: str) -> str:
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)

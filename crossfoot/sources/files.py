"""Read and write JSON Lines and CSV file drops so that values round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crossfoot.storage import read_table, write_table

CORRUPT_RECORD_COLUMN = "unreadable_line"

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
# RFC 4180 quoting. A null is written as an empty field and an empty string as "".
_FORMAT_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def export_files(df: DataFrame, folder: str, file_format: str) -> None:
    """Export a DataFrame as ``json`` lines or ``csv`` to a new folder, one file per task."""
    df.write.format(file_format).options(**_get_format_options(file_format)).save(
        folder
    )


def load_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    landing_path: str,
    *,
    multi_line: bool = True,
    **options: str,
) -> DataFrame:
    """Read a file drop with an explicit schema and return the valid rows.

    The files are parsed once into a table at ``landing_path``. Malformed records are quarantined
    there under ``status=quarantined``, with their raw text and source file path. A CSV header that
    does not match the schema raises an error. ``options`` override the default reader options.

    A CSV file whose values may contain line breaks must be read by a single task. Disable
    ``multi_line`` for large files without embedded line breaks so that Spark can split them.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    default_options = {
        **_get_format_options(file_format),
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    if file_format == "csv":
        # Use a null sentinel that appears in no file, so only unquoted empty fields become null.
        default_options |= {
            "nullValue": uuid.uuid4().hex,
            "enforceSchema": False,
            "multiLine": multi_line,
        }
    read_schema = StructType(
        [*schema.fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed_df = spark.read.load(
        folder, file_format, read_schema, **{**default_options, **options}
    )
    is_corrupt = F.isnotnull(CORRUPT_RECORD_COLUMN)
    audit_cols = {
        "file": F.when(is_corrupt, F.col("_metadata.file_path")),
        "status": F.when(is_corrupt, "quarantined").otherwise("loaded"),
    }
    write_table(parsed_df.withColumns(audit_cols), landing_path, ["status"])
    return read_table(spark, f"{landing_path}/status=loaded", schema)


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown file format {file_format!r}; use one of {sorted(_FORMAT_OPTIONS)}"
        )
    return _FORMAT_OPTIONS[file_format]

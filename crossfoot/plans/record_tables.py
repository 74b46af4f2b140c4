"""Store each feed's schemaless records as a typed table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from crossfoot.concurrency import side_by_side
from crossfoot.frames import column
from crossfoot.operators import typed_records
from crossfoot.operators.responses import MAX_TABLE_COLUMNS
from crossfoot.storage import materialize, save_table


@dataclass(frozen=True)
class RecordTable:
    """A feed's stored table and its mapping from dotted paths to column names."""

    rows: DataFrame
    columns: Mapping[str, str]

    def typed(
        self, path: str, data_type: str, element_field: str | None = None
    ) -> Column:
        """Return the column for a path, or null if its stored type is not ``data_type``.

        For an array of structs, ``element_field`` selects one field from each element.
        """
        value, stored_type = self._stored(path)
        if element_field and isinstance(stored_type, ArrayType):
            element_type = stored_type.elementType
            stored_type = None
            if (
                isinstance(element_type, StructType)
                and element_field in element_type.names
            ):
                value = value[element_field]
                stored_type = ArrayType(element_type[element_field].dataType)
        type_matches = (
            stored_type is not None and stored_type.simpleString() == data_type
        )
        return value if type_matches else F.lit(None).cast(data_type)

    def text(self, path: str) -> Column:
        """Return the column for a path as a string, or null if the path is not in the table."""
        value, stored_type = self._stored(path)
        return (
            F.to_json(value)
            if isinstance(stored_type, ArrayType)
            else value.cast("string")
        )

    def _stored(self, path: str) -> tuple[Column, DataType | None]:
        if path not in self.columns:
            return F.lit(None), None
        return column(self.columns[path]), self.rows.schema[self.columns[path]].dataType


def store_record_tables(
    records_df: DataFrame, folder: str, max_paths: int = MAX_TABLE_COLUMNS
) -> dict[str, RecordTable]:
    """Write the object records of each ``feed`` to ``<folder>/feed_<name>``, keeping all paths.

    Response bodies are parsed once and reused for both schema inference and the writes.
    """
    records_df = materialize(records_df)
    passthrough_cols = records_df.drop("record").columns

    def write_feed(
        feed: str, path_schemas: Mapping[str, typed_records.InferredSchema]
    ) -> tuple[str, RecordTable]:
        typed_df = typed_records.build_typed_table(
            records_df.filter(F.col("feed").eqNullSafe(feed)), path_schemas
        )
        table_name = "no_feed" if feed is None else f"feed_{quote(feed, safe='')}"
        stored_df = save_table(typed_df, f"{folder}/{table_name}")
        return feed, RecordTable(
            stored_df,
            typed_records.resolve_column_names(path_schemas, passthrough_cols),
        )

    feed_schemas = typed_records.infer_schemas(records_df, "feed", max_paths)
    return dict(
        side_by_side(
            records_df.sparkSession,
            (partial(write_feed, *entry) for entry in feed_schemas),
        )
    )

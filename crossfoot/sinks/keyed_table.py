"""A Parquet table that supports upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crossfoot.frames import create_literal_df, quoted, union_all
from crossfoot.operators.joins import lookup_join
from crossfoot.storage import (
    list_committed_subfolders,
    resolve_hadoop_path,
    read_table,
    write_table,
)

_VERSION_DIGITS = 10
_SNAPSHOT_SUFFIX = ".snapshot"
_IDS_SUFFIX = ".ids"
_ID_SCHEMA = "change_id string"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that returns the latest version of each key.

    Each change writes only its own rows to a new version folder and never rewrites existing data.
    An interrupted write stays uncommitted and invisible to readers. A change with a ``change_id``
    is idempotent, so a restarted stream can safely replay it. Concurrent writers are not supported.

    Attributes:
        unique: Whether each key has a single row. Otherwise a key identifies a group of rows of any
            size, such as one run's log, and a change replaces the whole group.
        compact_after: The number of changes after which the table is compacted into a snapshot,
            stored alongside all change IDs so far. Earlier versions are then no longer needed.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    unique: bool = True
    compact_after: int = 50
    _written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def upsert(
        self, rows: DataFrame, *, remove: Column | None = None, change_id: str = ""
    ) -> None:
        """Upsert rows by key. Rows that match the ``remove`` condition delete their key."""
        is_removed = F.lit(False) if remove is None else remove
        self._commit(self._conformed(rows, is_removed), change_id)

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        """Overwrite the given keys with ``rows``, deleting any key that has no replacement rows."""
        tombstones_df = (
            keys.select(*self.keys).distinct().withColumn("_removed", F.lit(True))
        )
        change_df = union_all(
            [rows.withColumn("_removed", F.lit(False)), tombstones_df]
        )
        self._commit(self._conformed(change_df, F.col("_removed")), "")

    def read(self) -> DataFrame:
        """Return the table's current rows. Later changes do not affect the returned DataFrame."""
        versions = _versions_since_snapshot(
            list_committed_subfolders(self.spark, self.folder)
        )
        if not versions:
            return create_literal_df(self.spark, [], self.schema)
        stored_schema = self._change_schema().add("_version", "long")
        df = self.spark.read.schema(stored_schema).parquet(
            *(f"{self.folder}/{v}" for v in versions)
        )
        if len(versions) > 1:
            df = self._newest(df)
        return df.filter(~F.col("_removed")).select(*map(quoted, self.schema.names))

    def has_change(self, change_id: str) -> bool:
        """Return whether a change with this ID has been applied."""
        return self._has_change(
            change_id, list_committed_subfolders(self.spark, self.folder)
        )

    @property
    def next_version(self) -> int:
        """The version number of the next change."""
        return _next_version_number(list_committed_subfolders(self.spark, self.folder))

    def superseded(self) -> list[str]:
        """List the folders older than the second-latest snapshot, which are eligible for cleanup.

        Retaining one extra snapshot gives in-flight readers time to finish.
        """
        versions = list_committed_subfolders(self.spark, self.folder)
        snapshots = [name for name in versions if name.endswith(_SNAPSHOT_SUFFIX)]
        retention_cutoff = snapshots[-2] if len(snapshots) > 1 else ""
        return [f"{self.folder}/{name}" for name in versions if name < retention_cutoff]

    def expire(self) -> None:
        """Delete only the superseded folders written by this instance."""
        for path in self._written.intersection(self.superseded()):
            fs, hadoop_path = resolve_hadoop_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._written.remove(path)

    def _has_change(self, change_id: str, versions: list[str]) -> bool:
        if change_id in _parse_change_ids(versions):
            return True
        matches_id = F.col("change_id") == change_id
        return any(
            not ids_df.filter(matches_id).isEmpty()
            for ids_df in self._compacted_ids(versions)
        )

    def _compacted_ids(self, versions: list[str]) -> list[DataFrame]:
        """Return a list holding the latest snapshot's change ID table, if there is a snapshot."""
        return [
            read_table(
                self.spark,
                f"{self.folder}/{name[:_VERSION_DIGITS]}{_IDS_SUFFIX}",
                _ID_SCHEMA,
            )
            for name in _versions_since_snapshot(versions)[:1]
            if name.endswith(_SNAPSHOT_SUFFIX)
        ]

    def _change_schema(self) -> StructType:
        return self.schema.toNullable().add("_removed", "boolean")

    def _conformed(self, rows: DataFrame, is_removed: Column) -> DataFrame:
        return rows.withColumn("_removed", is_removed).to(self._change_schema())

    def _newest(self, rows: DataFrame) -> DataFrame:
        if self.unique:
            latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
            return rows.withColumn("_newest", latest_version).filter(
                "_version = _newest"
            )
        latest_version = rows.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        return lookup_join(
            rows,
            latest_version,
            [*self.keys, "_version"],
            "left_semi",
            nulls_match=True,
        )

    def _commit(self, rows: DataFrame, change_id: str) -> None:
        versions = list_committed_subfolders(self.spark, self.folder)
        if change_id and self._has_change(change_id, versions):
            return
        version_number = _next_version_number(versions)
        self._write_version(rows, version_number, f"-{change_id}" if change_id else "")
        if len(_versions_since_snapshot(versions)) >= self.compact_after:
            recent_id_rows = zip(
                sorted(
                    {change_id, *_parse_change_ids(_versions_since_snapshot(versions))}
                )
            )
            id_dfs = [
                create_literal_df(self.spark, recent_id_rows, _ID_SCHEMA),
                *self._compacted_ids(versions),
            ]
            snapshot_df = self.read().withColumn("_removed", F.lit(False))
            self._write_version(union_all(id_dfs), version_number + 1, _IDS_SUFFIX)
            self._write_version(snapshot_df, version_number + 1, _SNAPSHOT_SUFFIX)

    def _write_version(self, rows: DataFrame, version_number: int, suffix: str) -> None:
        path = f"{self.folder}/{version_number:0{_VERSION_DIGITS}d}{suffix}"
        write_table(
            rows.withColumn("_version", F.lit(version_number).cast("long")), path
        )
        self._written.add(path)


def _next_version_number(versions: list[str]) -> int:
    return int(versions[-1][:_VERSION_DIGITS]) + 1 if versions else 0


def _parse_change_ids(versions: list[str]) -> set[str]:
    return {version.partition("-")[2] for version in versions}


def _versions_since_snapshot(versions: list[str]) -> list[str]:
    snapshot_indices = [
        index for index, name in enumerate(versions) if name.endswith(_SNAPSHOT_SUFFIX)
    ]
    return [
        name
        for name in versions[max(snapshot_indices, default=0) :]
        if not name.endswith(_IDS_SUFFIX)
    ]

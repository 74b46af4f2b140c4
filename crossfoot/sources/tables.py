"""Input table resolvers. Any object indexable by name works, including a dict of DataFrames."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from crossfoot.frames import quoted

_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
_SPLIT_OPTIONS = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")


class TableResolver(Protocol):
    """Resolves a table name to a DataFrame."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass
class ParquetTables:
    """Tables stored as ``<folder>/<name>.parquet``. Files are listed once, on first access."""

    spark: SparkSession
    folder: str
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.parquet(
                f"{self.folder}/{name}.parquet"
            )
        return self._opened[name]


@dataclass(frozen=True)
class CatalogTables:
    """Tables in one namespace of the session's catalog."""

    spark: SparkSession
    namespace: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{name}")


@dataclass(frozen=True)
class JdbcSplit:
    """Partitioning settings for parallel JDBC reads. Rows outside the bounds are still read."""

    column: str
    lower: object
    upper: object
    partitions: int


@dataclass(frozen=True)
class JdbcTables:
    """Database tables read over JDBC with predicate and projection pushdown.

    Every table needs a ``JdbcSplit``, because Spark would otherwise read it through a single
    connection. ``options`` holds additional JDBC options, such as credentials.
    """

    spark: SparkSession
    url: str
    splits: Mapping[str, JdbcSplit]
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, name: str) -> dict[str, str]:
        """Return the JDBC reader options for a table."""
        if name not in self.splits:
            raise KeyError(f"No split is declared for database table {name}")
        split = self.splits[name]
        return {
            "fetchsize": "10000",
            **self.options,
            "url": self.url,
            "dbtable": name,
            "partitionColumn": split.column,
            "lowerBound": str(split.lower),
            "upperBound": str(split.upper),
            "numPartitions": str(split.partitions),
        }

    def __getitem__(self, name: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self.reader_options(name)).load()
        )


@dataclass(frozen=True)
class JdbcCatalog(JdbcTables):
    """``JdbcTables`` that also push sums and counts down to the database.

    Aggregate pushdown requires Spark's JDBC catalog. Each partition returns partial aggregates,
    which Spark then combines. ``catalog`` is the name under which the database is registered in the
    session, and ``namespace`` is the database schema that contains the tables.
    """

    namespace: str = "mart"
    catalog: str = "warehouse"

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that register the database as a catalog."""
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": "true",
            "pushDownAggregate": "true",
            **self.options,
            "url": self.url,
        }
        prefix = f"spark.sql.catalog.{self.catalog}"
        return {prefix: _JDBC_CATALOG} | {
            f"{prefix}.{key}": options[key] for key in options
        }

    def scan_options(self, name: str) -> dict[str, str]:
        """Return a table's partitioning options, applied on top of the catalog options."""
        options = self.reader_options(name)
        return {key: options[key] for key in _SPLIT_OPTIONS}

    def __getitem__(self, name: str) -> DataFrame:
        options = self.scan_options(name)
        for key, value in self.settings().items():
            self.spark.conf.set(key, value)
        qualified_name = ".".join(map(quoted, (self.catalog, self.namespace, name)))
        return self.spark.read.options(**options).table(qualified_name)

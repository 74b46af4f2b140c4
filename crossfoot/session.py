"""Build a Spark session configured for reconciliation jobs."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from crossfoot.local import is_local
from crossfoot.storage import new_shared_path, write_bytes

PACKAGE_ARCHIVE = "crossfoot-package.zip"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ship_lock = threading.Lock()

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming queries retain state for every key they have seen, which may not fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A suite compiles far more than the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For local sessions on small datasets, such as tests, where the JVM's optimising JIT compiler and
# query plan formatting cost more time than they save. Do not use these for large runs.
SMALL_DATA_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library gives the same results on any other session.

    A local session defaults to one shuffle partition per core instead of 200.
    """
    builder = SparkSession.builder.appName("crossfoot").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    sc = spark.sparkContext
    if is_local(sc) and not spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without an install."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        is_shipped = any(name.endswith(PACKAGE_ARCHIVE) for name in sc.listFiles)
        if package_dir.is_dir() and not is_shipped:
            archive_path = f"{new_shared_path(spark, 'package')}/{PACKAGE_ARCHIVE}"
            sc.addPyFile(write_bytes(spark, archive_path, _zip_package(package_dir)))


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()

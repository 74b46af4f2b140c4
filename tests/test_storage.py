from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from crossfoot import storage
from crossfoot.sinks.keyed_table import KeyedTable
from tests.support import list_data_files, rows

SCHEMA = "key string, value bigint"


@pytest.fixture
def table(spark, frame, folder):
    return KeyedTable(spark, folder, frame(SCHEMA).schema, ["key"], compact_after=2)


def test_materialize_uses_configured_checkpoint_directory(spark, settings, folder):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({storage.CHECKPOINT_SETTING: folder})

    assert storage.materialize(spark.range(3)).count() == 3
    assert list(Path(folder).glob("*/rdd-*"))


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("foreign", ["notes.txt", "key=a/part-0.parquet"])
def test_overwrite_fails_if_directory_contains_unmanaged_files(frame, folder, foreign):
    df = frame(SCHEMA, ("a", 1))
    for _ in range(2):
        storage.write_table(df, folder, ["key"])
    Path(folder, foreign).write_text("keep me")

    for write in (storage.write_table, storage.replace_partitions):
        with pytest.raises(FileExistsError):
            write(df, folder, ["key"])
    assert Path(folder, foreign).exists()


def test_upsert_updates_deletes_and_reinserts_keys_across_compaction(table, frame):
    assert rows(table.read()) == []
    table.upsert(frame(SCHEMA, ("a", 1), ("b", 1), (None, 1)))
    initial_df = table.read()
    table.upsert(
        frame("key string, value int", ("a", 0), (None, 2)), remove=F.col("value") == 0
    )
    assert rows(table.read()) == [(None, 2), ("b", 1)]

    table.upsert(frame(SCHEMA, ("c", 3)))
    assert all("snapshot" in path for path in table.read().inputFiles())
    table.upsert(frame(SCHEMA, ("a", 4)))
    assert rows(table.read()) == [(None, 2), ("a", 4), ("b", 1), ("c", 3)]
    assert rows(initial_df) == [(None, 1), ("a", 1), ("b", 1)]


def test_upsert_skips_duplicate_change_id(table, frame, folder):
    table.upsert(frame(SCHEMA, ("a", 1)), change_id="batch_1")
    files_before = list_data_files(folder)
    table.upsert(frame(SCHEMA, ("a", 2)), change_id="batch_1")

    assert list_data_files(folder) == files_before


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table, frame):
    table.upsert(frame(SCHEMA, ("a", 1)))
    two_partition_df = spark.range(0, 2, 1, 2)
    failing_df = two_partition_df.selectExpr(
        "'a' AS key", "if(id = 0, 9, raise_error('x')) AS value"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.upsert(failing_df, change_id="load")
    assert rows(table.read()) == [("a", 1)]

    table.upsert(frame(SCHEMA, ("a", 2)), change_id="load")
    assert rows(table.read()) == [("a", 2)]


def test_expiring_versions_preserves_rows_and_change_ids(spark, table, frame, folder):
    for batch_id in range(5):
        table.upsert(
            frame(SCHEMA, (f"k{batch_id % 3}", batch_id)), change_id=f"batch_{batch_id}"
        )
    reopened = KeyedTable(spark, folder, table.schema, ["key"])
    reopened.expire()
    assert table.superseded()

    table.expire()
    assert not table.superseded() and len(list(Path(folder).iterdir())) == 5
    assert [reopened.has_change(f"batch_{batch_id}") for batch_id in (0, 4, 5)] == [
        True,
        True,
        False,
    ]
    assert rows(reopened.read()) == [("k0", 3), ("k1", 4), ("k2", 2)]

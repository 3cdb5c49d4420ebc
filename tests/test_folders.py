"""Folder table writes are atomic, idempotent per batch, and never delete other writers' data."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from cartpulse.sources import workspace
from cartpulse.sources.event_log import EventLog, LogSnapshot
from cartpulse.sources.files import SharedPath
from cartpulse.sources.folders import FolderTable, KeyedTable
from cartpulse.sources.targets import Batch
from tests.shops import get_io_bytes, make_df, collect_tuples

ID_SCHEMA = "id bigint"


def ids(df) -> list[int]:
    return sorted(value for (value,) in collect_tuples(df))


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(spark, str(tmp_path), ID_SCHEMA)


@pytest.fixture
def failing_rows(spark):
    value = when(col("id") == 99, raise_error(lit("lost"))).otherwise(col("id"))
    return spark.range(0, 100, 1, 4).select(value.alias("id"))


def test_new_table_is_empty_with_declared_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint")]
    assert ids(table.read()) == []


def test_append_is_idempotent_per_source_and_batch(spark, table):
    for value, batch in enumerate([("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)]):
        table.append(spark.range(value, value + 1), Batch(*batch))
    assert ids(table.read()) == [0, 2, 4]


def test_replayed_batch_does_not_restore_stale_state(spark, table):
    for value, batch_id in enumerate([0, 1, 0]):
        table.replace(spark.range(value, value + 1), Batch("a", batch_id))
    assert ids(table.read()) == [1]


def test_reader_keeps_snapshot_during_replace(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((col("id") + 10).alias("id")))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])


@pytest.mark.parametrize("write", [FolderTable.append, FolderTable.replace])
def test_failed_write_is_not_committed_and_can_be_retried(
    spark, table, failing_rows, write
):
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        write(table, failing_rows, Batch("a", 0))
    assert ids(table.read()) == [0]
    write(table, spark.range(5, 6), Batch("a", 0))
    assert ids(table.read())[-1] == 5


def test_writer_deletes_only_its_own_superseded_versions(spark, table, tmp_path):
    table.replace(spark.range(1))
    other_writer_df = table.read()
    writer = FolderTable(spark, str(tmp_path), ID_SCHEMA)
    writer.retention_seconds = 0
    writer.append(spark.range(1, 2))
    writer.append(spark.range(2, 3))
    assert ids(writer.read()) == [0, 1, 2]
    writer.replace(spark.range(3, 4))
    assert len(list(tmp_path.glob("data-*"))) == 2
    assert (ids(other_writer_df), ids(writer.read())) == ([0], [3])


def test_log_and_archive_are_replaced_atomically(spark, tmp_path, failing_rows):
    def make_snapshot(events_df, archive_df):
        return LogSnapshot(events_df.toDF("product_id"), archive_df.toDF("product_id"))

    log = EventLog(spark, str(tmp_path))
    log.rewrite(make_snapshot(spark.range(1), spark.range(2)))
    with pytest.raises(Exception, match="lost"):
        log.rewrite(make_snapshot(spark.range(7), failing_rows))
    assert [ids(df.select("product_id")) for df in log.history()[:2]] == [[0], [0, 1]]


def test_compaction_bounds_part_count_and_empty_batches_add_no_parts(
    spark, table, tmp_path
):
    table.append(spark.range(0), Batch("a", 0))
    assert table.manifest().includes(Batch("a", 0)) and not list(
        tmp_path.glob("data-*")
    )
    table.merge_at, table.retention_seconds = 4, 0
    for batch_id in range(1, 15):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), Batch("a", batch_id)
        )
        assert len(table.manifest().parts) == len(list(tmp_path.glob("data-*"))) <= 4
    assert ids(table.read()) == list(range(1, 15))


def test_large_parts_are_not_recompacted(spark, table):
    table.merge_at, table.sealed_bytes = 2, 1
    for value in range(5):
        table.append(spark.range(value, value + 1, numPartitions=1))
    assert list(table.manifest().parts) == ["sealed-2", "sealed-4", "5"]
    assert ids(table.read()) == list(range(5))


def test_single_key_upsert_avoids_full_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.upsert(
        spark.range(0, 600_000, numPartitions=1).withColumn("value", -col("id"))
    )
    table_bytes = table.path.size()
    io_before = get_io_bytes(spark)
    table.upsert(table.read(spark.range(7, 8)).withColumn("value", 2 * col("value")))
    bytes_read, bytes_written = get_io_bytes(spark) - io_before
    assert bytes_read < table_bytes / 10 and bytes_written < table_bytes / 100
    assert collect_tuples(table.read(spark.range(7, 9)).orderBy("id")) == [
        (7, -14),
        (8, -8),
    ]


@pytest.mark.parametrize("first_keys", [3, 2000])
def test_upsert_replaces_all_rows_per_key_across_compactions(
    spark, tmp_path, first_keys
):
    schema = "key bigint, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    table.merge_at = 3
    expected = {}
    for value, keys in enumerate(
        [range(first_keys), [1, 1], [None], [1], [None, 2], [-1, -1], []]
    ):
        table.upsert(make_df(spark, [(key, value) for key in keys], schema))
        expected |= {key: [(key, value)] * keys.count(key) for key in keys}
        assert len(table.manifest().parts) <= 3
    assert sorted(collect_tuples(table.read()), key=str) == sorted(
        sum(expected.values(), []), key=str
    )
    assert collect_tuples(table.read(make_df(spark, [(1,)], "key bigint"))) == [(1, 3)]


def test_manifest_is_never_overwritten(spark, tmp_path):
    file = SharedPath(spark, str(tmp_path / "manifest"))
    file.create_text("first é")
    with pytest.raises(FileExistsError):
        file.create_text("second")
    assert file.read_text() == "first é"


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with workspace.scratch_scope():
        file = Path(
            urlsplit(workspace.materialize(spark.range(3)).inputFiles()[0]).path
        )
        assert file.is_relative_to(urlsplit(workspace.get_shared_folder(spark)).path)
        assert file.exists()
    assert not file.exists()


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)

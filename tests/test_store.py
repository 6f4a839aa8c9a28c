"""Tests that TableStore writes are atomic and never delete files written by another run."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from feedgauge.scratch import new_scratch_path, get_scratch_root
from feedgauge.sinks.store import TableStore, Table
from tests.building import make_df
from tests.comparing import sorted_rows

SCHEMA = {"part": "string", "value": "bigint"}
OVERWRITE_TABLE = Table("replaced", SCHEMA, ("part",))
APPEND_TABLE = Table("added", SCHEMA, ("part",), accumulates=True)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "odd [name] {here} 100%"))


def write(store, rows, batch_id="unnamed"):
    with store.revision(batch_id):
        for table in (OVERWRITE_TABLE, APPEND_TABLE):
            store.write(table, make_df(store.spark, SCHEMA, rows))


def test_write_overwrites_or_appends_only_to_target_partitions(store):
    write(store, [("007", 1), ("b", 2)])
    original_files = set(Path(store.root).rglob("*.parquet"))
    snapshot_df = store.read(OVERWRITE_TABLE)
    write(store, [("b", 3)])
    assert sorted_rows(store.read(OVERWRITE_TABLE)) == [("007", 1), ("b", 3)]
    assert sorted_rows(store.read(APPEND_TABLE, part=["b", "missing"])) == [
        ("b", 2),
        ("b", 3),
    ]
    assert sorted_rows(store.read(APPEND_TABLE, part=[])) == []
    assert sorted_rows(snapshot_df) == [("007", 1), ("b", 2)]
    assert all(path.exists() for path in original_files)
    assert [
        Path(version_dir).parent.name
        for version_dir in store.superseded(OVERWRITE_TABLE)
    ] == ["part=b"]
    assert store.superseded(APPEND_TABLE) == []


def test_store_expires_only_its_own_superseded_versions(store):
    expiring_store = TableStore(store.spark, store.root, keep=1)
    for value, writer in enumerate(
        [store, expiring_store, expiring_store, expiring_store]
    ):
        with writer.revision():
            for table in (OVERWRITE_TABLE, APPEND_TABLE):
                writer.write(table, make_df(store.spark, SCHEMA, [("a", value)]), "a")
    files = sorted(Path(store.root, OVERWRITE_TABLE.name).rglob("*.parquet"))
    assert [
        value
        for file in files
        for value in pq.ParquetFile(file).read()["value"].to_pylist()
    ] == [0, 3]
    assert store.read(APPEND_TABLE).count() == 4


def test_partition_can_be_truncated(store):
    write(store, [("a", 1), ("b", 2), ("c", 3)])
    with store.revision():
        store.write(OVERWRITE_TABLE, make_df(store.spark, SCHEMA, []), "a")
        store.cover(OVERWRITE_TABLE, "b")
    assert sorted_rows(store.read(OVERWRITE_TABLE)) == [("c", 3)]


def test_uncommitted_revision_is_visible_only_to_its_writer(store):
    write(store, [("a", 1)], "first_1")
    with pytest.raises(InterruptedError), store.revision("second"):
        store.write(OVERWRITE_TABLE, make_df(store.spark, SCHEMA, [("a", 2)]))
        assert sorted_rows(store.read(OVERWRITE_TABLE)) == [("a", 2)]
        assert sorted_rows(
            TableStore(store.spark, store.root).read(OVERWRITE_TABLE)
        ) == [("a", 1)]
        raise InterruptedError
    assert sorted_rows(store.read(OVERWRITE_TABLE)) == [("a", 1)]
    assert store.holds("first_1") and not store.holds("second")


def test_merge_fails_on_conflict_with_newer_revision(store):
    with pytest.raises(RuntimeError, match="newer revision"), store.revision():
        write(TableStore(store.spark, store.root), [("a", 1)])
        store.read(OVERWRITE_TABLE)


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert (store.read(APPEND_TABLE).dtypes, store.read(APPEND_TABLE).count()) == (
        list(SCHEMA.items()),
        0,
    )


def test_rejects_path_traversal_in_partition_values(store):
    with pytest.raises(ValueError, match="may only hold"), store.revision():
        store.cover(OVERWRITE_TABLE, "../../elsewhere")


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))

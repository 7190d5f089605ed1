"""Tests that tables stay consistent and readable across retries and failures."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, floor, isnull, lit

from tickwright.schemas import LONG, SchemaMismatchError, build_schema
from tickwright.session import settings
from tickwright.storage import folded_table, versioned_table
from tickwright.storage.batch_table import (
    BatchTable,
    ConnectorTable,
    write_with_quarantine,
)
from tickwright.storage.folded_table import MergeOnReadTable
from tickwright.storage.location import create_workspace, shared_folder
from tickwright.storage.versioned_table import VersionedTable, partition_of, tier_of

IDS_SCHEMA = build_schema(id=LONG)


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(8).filter(isnull(assert_true(col("id") != 5, lit("planned"))))


def test_batch_append_is_idempotent_and_atomic(spark, folder):
    table = BatchTable(folder / "table", IDS_SCHEMA)
    assert ids(table.read()) == []
    table.append(spark.range(2), "first")
    table.append(spark.range(2), "first")
    with pytest.raises(PySparkException, match="planned"):
        table.append(make_failing_df(spark), "second")
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(1, 3), "second")
    assert ids(table.read()) == [0, 1, 1, 2]


def test_append_rejects_mismatched_schema(spark, folder):
    for column in (lit("text").alias("id"), col("id").alias("other")):
        with pytest.raises(SchemaMismatchError):
            BatchTable(folder, IDS_SCHEMA).append(
                spark.range(1).select(column), "batch"
            )


def test_connector_applies_options_and_hides_them_from_repr(spark, folder):
    # Dummy password, used only in this test.
    table = ConnectorTable(
        "json", IDS_SCHEMA, {"path": folder.path, "password": "not-a-secret"}
    )
    table.append(spark.range(2), "batch")
    assert ids(spark.read.json(folder.path)) == [0, 1]
    assert "not-a-secret" not in repr(table)


def test_quarantine_is_empty_when_all_rows_are_valid(spark, folder):
    valid_df, quarantine_df = write_with_quarantine(
        spark.range(2), lit(True), folder / "split"
    )
    assert (ids(valid_df), ids(quarantine_df)) == ([0, 1], [])


@pytest.fixture
def by_tens(spark, folder):
    table = VersionedTable(folder, IDS_SCHEMA, floor(col("id") / 10))
    table.append(spark.range(9, 11))
    return table


def union(stored, new):
    return stored.union(new)


def test_merge_rewrites_only_affected_partitions(spark, by_tens):
    before = set(by_tens.version().folders)
    by_tens.merge(spark.range(11, 12), union)
    assert [
        partition_of(name) for name in before.intersection(by_tens.version().folders)
    ] == ["0"]
    assert ids(by_tens.read()) == [9, 10, 11]


def test_merge_is_atomic_and_skips_repeated_loads(spark, by_tens):
    with pytest.raises(PySparkException, match="planned"):
        by_tens.merge(
            spark.range(1), lambda stored, new: make_failing_df(spark), "monday"
        )
    assert ids(by_tens.read()) == [9, 10]
    for _ in range(2):
        by_tens.merge(spark.range(1), union, "monday")
    assert ids(by_tens.read()) == [0, 9, 10]


def test_reads_have_snapshot_isolation(spark, by_tens):
    snapshot_df = by_tens.read()
    by_tens.replace(spark.range(1))
    assert (ids(snapshot_df), ids(by_tens.read())) == ([9, 10], [0])


def test_upsert_matches_null_keys(spark, folder):
    table = VersionedTable(folder, build_schema(IDS_SCHEMA, key=LONG))
    for start in (1, 2):
        table.upsert(spark.range(start, start + 1).to(table.schema), ["key"])
    assert ids(table.read()) == [2]


def test_writer_deletes_only_its_own_expired_folders(
    spark, folder, by_tens, monkeypatch
):
    monkeypatch.setattr(versioned_table, "VERSIONS_KEPT", 1)
    existing_folders = by_tens.version().folders
    new_writer = VersionedTable(folder, IDS_SCHEMA)
    written_folders = []
    for _ in range(3):
        new_writer.replace(spark.range(1))
        written_folders += new_writer.version().folders
    assert all((folder / name).exists() for name in existing_folders)
    assert [(folder / name).exists() for name in written_folders] == [False, True, True]


def test_workspace_is_created_under_configured_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in create_workspace(spark, "anything").path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_settings_are_reverted_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_merge_on_read_table_compacts_folders_and_preserves_totals(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(folded_table, "FOLDERS_PER_TIER", 2)

    def sum_counts(df):
        return df.groupBy("id").agg(F.sum("count").alias("count"))

    table = MergeOnReadTable(
        folder, build_schema(IDS_SCHEMA, count=LONG), col("id") % 2, sum_counts, "id"
    )
    for batch in (1, 2, 2, 3, 4, 5):
        table.add(spark.range(batch).groupBy("id").count(), str(batch))
    assert dict(table.current().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
    assert sorted(map(tier_of, table.version().folders)) == [0, 2, 2]


def test_connector_setup_is_idempotent_and_validates_schema(spark, folder):
    table = ConnectorTable("parquet", IDS_SCHEMA, {"path": (folder / "table").path})
    table.setup(spark)
    table.append(spark.range(2), "batch")
    table.setup(spark)
    assert ids(spark.read.parquet(table.options["path"])) == [0, 1]
    with pytest.raises(SchemaMismatchError):
        ConnectorTable("parquet", build_schema(other=LONG), table.options).setup(spark)

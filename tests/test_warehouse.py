"""Tests that warehouse setup is idempotent and causes no data loss."""

import pytest

from tickwright.schemas import LONG, STRING, SchemaMismatchError, build_schema
from tickwright.storage.location import generate_unique_name
from tickwright.storage.warehouse import Warehouse

NOTES_SCHEMA = build_schema(id=LONG, note=STRING)


@pytest.fixture
def warehouse(spark, folder):
    warehouse = Warehouse(
        spark, f"test_{generate_unique_name()}", (folder / "it's here").path
    )
    warehouse.setup(["notes"], [NOTES_SCHEMA])
    warehouse.insert("notes", spark.sql("SELECT 'first' AS note, 1L AS id"))
    return warehouse


def notes(warehouse):
    return sorted(map(tuple, warehouse.read("notes").collect()))


def test_repeated_setup_preserves_inserted_and_streamed_rows(spark, warehouse):
    warehouse.table("notes").append(
        spark.sql("SELECT 2L AS id, 'second' AS note"), "batch"
    )
    warehouse.setup(["notes"], [NOTES_SCHEMA])
    assert notes(warehouse) == [(1, "first"), (2, "second")]
    assert spark.catalog.currentDatabase() == "default"


def test_setup_registers_existing_data_in_new_database(spark, warehouse):
    new_warehouse = Warehouse(spark, f"test_{generate_unique_name()}", warehouse.path)
    new_warehouse.setup(["notes"], [NOTES_SCHEMA])
    assert notes(new_warehouse) == [(1, "first")]


def test_replaced_table_stays_empty_and_old_files_are_retained(spark, warehouse):
    old_table = warehouse.table("notes")
    warehouse.setup(["notes"], [NOTES_SCHEMA], replace=True)
    new_warehouse = Warehouse(spark, f"test_{generate_unique_name()}", warehouse.path)
    new_warehouse.setup(["notes"], [NOTES_SCHEMA])
    assert (notes(warehouse), notes(new_warehouse), old_table.read().count()) == (
        [],
        [],
        1,
    )


def test_setup_does_not_replace_managed_table(spark, warehouse):
    spark.range(1).write.saveAsTable(f"{warehouse.database}.theirs")
    with pytest.raises(ValueError, match="managed table"):
        warehouse.setup(["theirs"], [NOTES_SCHEMA], replace=True)
    assert warehouse.read("theirs").count() == 1


def test_setup_rejects_mismatched_table_definitions(warehouse):
    with pytest.raises(ValueError, match="2 table names for 1 definitions"):
        warehouse.setup(["notes", "more"], [NOTES_SCHEMA])
    with pytest.raises(SchemaMismatchError):
        warehouse.setup(["notes"], [build_schema(NOTES_SCHEMA, id=STRING)])


def test_insert_values_matches_columns_by_name_and_rejects_incomplete_rows(warehouse):
    warehouse.insert_values("notes", ["note", "id"], [("second", 2)])
    for columns, values in ((["id"], [(3,)]), (["id", "note"], [(3, "third"), (4,)])):
        with pytest.raises(SchemaMismatchError):
            warehouse.insert_values("notes", columns, values)
    assert notes(warehouse) == [(1, "first"), (2, "second")]

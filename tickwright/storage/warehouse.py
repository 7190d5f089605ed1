"""The Spark catalog database that holds the detail and summary tables."""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct
from pyspark.sql.types import StructType

from tickwright.schemas import SchemaMismatchError, check_schema, conform_to_schema
from tickwright.storage.batch_table import BatchTable
from tickwright.storage.location import Location, generate_unique_name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True, kw_only=True)
class CatalogTable(BatchTable):
    """A batch table registered in the catalog, so it can be queried by name in SQL."""

    name: str

    @property
    def generation(self) -> int:
        """The generation number, which starts at 1 and increments when the table is replaced."""
        match = re.search(r"/generation-(\d+)/?$", self.location.path)
        return int(match[1]) if match else 1

    def append(self, df: DataFrame, label: str) -> None:
        super().append(df, label)
        self.location.spark.catalog.refreshTable(self.name)


@dataclass(frozen=True)
class Warehouse:
    """A database of Parquet tables, stored at ``path`` or the catalog's default location."""

    spark: SparkSession
    database: str
    path: str | None = None

    @classmethod
    def in_workspace(cls, workspace: Location) -> "Warehouse":
        """Return a warehouse under ``workspace`` with a database name unique to this run."""
        return cls(
            workspace.spark,
            f"market_{generate_unique_name()}",
            (workspace / "warehouse").path,
        )

    def setup(
        self, names: Sequence[str], schemas: Sequence[StructType], replace: bool = False
    ) -> None:
        """Create the database and tables if missing. With ``replace``, recreate the tables empty.

        The tables are external, so a new session recovers their data even if the catalog entries
        are lost. A replaced table points to a new directory; its old files are left in place.
        """
        if len(names) != len(schemas):
            raise ValueError(f"{len(names)} table names for {len(schemas)} definitions")
        location_clause = f" LOCATION {_quote_literal(self.path)}" if self.path else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}{location_clause}"
        )
        root = self._location(f"DATABASE {_quote_identifier(self.database)}")
        with self.selected():
            for name, schema in zip(names, schemas):
                if replace:
                    self._forget(name)
                folder = _get_generation_location(root / name, advance=replace)
                self.spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {self._full_name(name)} ({schema.toDDL()})"
                    " USING parquet OPTIONS (recursiveFileLookup 'true')"
                    f" LOCATION {_quote_literal(folder.path)}"
                )
                check_schema(self.read(name).schema, schema)

    @contextmanager
    def selected(self) -> Iterator[None]:
        """Temporarily set this as the session's current database."""
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            yield
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._full_name(name))

    def insert(self, name: str, df: DataFrame) -> None:
        """Insert rows, matching columns by name. Raise an error if the columns or types differ."""
        conform_to_schema(df, self.read(name).schema).write.insertInto(
            self._full_name(name)
        )

    def insert_values(
        self, name: str, columns: Sequence[str], values: Sequence[Sequence[Any]]
    ) -> None:
        """Insert a small number of literal rows, such as manual corrections."""
        table_schema = self.read(name).schema
        if sorted(columns) != sorted(table_schema.names) or any(
            len(row) != len(columns) for row in values
        ):
            raise SchemaMismatchError(
                f"every row needs one value for each of {table_schema.names}"
            )
        input_schema = StructType([table_schema[column] for column in columns])
        self.insert(name, self.spark.createDataFrame(values, input_schema))

    def table(
        self, name: str, options: Mapping[str, str] | None = None
    ) -> CatalogTable:
        """Return the table as a streaming sink that writes with the given Parquet options."""
        location = self._location(f"TABLE EXTENDED {self._full_name(name)}")
        schema = self.read(name).schema
        return CatalogTable(location, schema, options or {}, name=self._full_name(name))

    def describe(self, name: str) -> DataFrame:
        """Profile a table, returning one row per column with its type, row count and null count."""
        df = self.read(name)
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(position).alias("column_position"),
                lit(field.name).alias("column_name"),
                lit(field.dataType.simpleString()).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(field.name)).alias("null_count"),
            )
            for position, field in enumerate(df.schema, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))

    def _forget(self, name: str) -> None:
        """Drop an external table. Raise an error for a managed table, whose files would be deleted."""
        table = self._full_name(name)
        catalog = self.spark.catalog
        if (
            catalog.tableExists(table)
            and catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{table} is a managed table, so replacing it would delete its files"
            )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _full_name(self, name: str) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def _location(self, describe_target: str) -> Location:
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE {describe_target}").collect()
        }
        return Location(self.spark, metadata["Location"])


def _get_generation_location(table_root: Location, advance: bool) -> Location:
    """Get or create the table's latest generation directory, or the next one if ``advance`` is set."""
    matches = (re.fullmatch(r"generation-(\d+)", name) for name in table_root.names())
    latest_generation = max((int(match[1]) for match in matches if match), default=0)
    folder = table_root / f"generation-{max(1, latest_generation + advance)}"
    folder.make_folder()
    return folder

"""Helpers for accessing Parquet test datasets from Spark, DuckDB and plain Python."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.compare import to_rows

TABLES = (
    "archive_lines",
    "condition_codes",
    "events",
    "feed_messages",
    "instruments",
    "misdated_records",
    "summary_log",
    "symbol_lookups",
    "tape_reports",
    "ticker_lists",
    "topic_records",
    "trades",
)


class Dataset:
    def __init__(self, folder):
        self.path = str(folder)
        self._database = duckdb.connect()
        for name in TABLES:
            self._database.read_parquet(self.file(name)).create_view(name)

    def file(self, name):
        return f"{self.path}/{name}.parquet"

    def schema(self, name):
        return pq.read_schema(self.file(name)).remove_metadata()

    def rows(self, name):
        return to_rows(pq.read_table(self.file(name)))

    def frame(self, spark, name):
        return spark.read.parquet(self.file(name))

    def sql(self, query):
        return self._database.sql(query).to_arrow_table()


def make_df(spark, rows, schema):
    """Create a DataFrame from dicts with epoch-microsecond timestamps. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_dataset(folder, tables, like):
    """Write lists of dicts as Parquet tables with the schemas of `like`. Omitted tables are empty."""
    for name in TABLES:
        table = pa.Table.from_pylist(tables.get(name, []), like.schema(name))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=500)
    return Dataset(folder)


def write_empty_dataset(folder, like):
    return write_dataset(folder, {}, like)


class FileStreamFeeder:
    """Feed a table to a file stream's source directory in batches, sorted by the `order` columns."""

    def __init__(self, spark, dataset, name, folder, order, parts=3):
        table = pq.read_table(dataset.file(name)).sort_by(
            [(c, "ascending") for c in order]
        )
        batch_size = -(-len(table) // parts)
        self._parts = [table.slice(i * batch_size, batch_size) for i in range(parts)]
        self._reader = spark.readStream.schema(dataset.frame(spark, name).schema)
        self.folder = folder / name
        self.folder.mkdir()

    def stream(self):
        return self._reader.parquet(str(self.folder))

    def deliver(self):
        """Write the next batch and return True, or return False if none remain."""
        if not self._parts:
            return False
        pq.write_table(
            self._parts.pop(0), self.folder / f"part-{len(self._parts)}.parquet"
        )
        return True

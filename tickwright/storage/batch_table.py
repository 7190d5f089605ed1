"""Append-only tables used as streaming sinks."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from tickwright.schemas import SchemaMismatchError, conform_to_schema
from tickwright.session import cached, settings
from tickwright.storage.location import Location, create_workspace, generate_unique_name

MAX_ROWS_PER_FILE = 5_000_000
OPEN_FILES_PER_TASK = 8
PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


class Sink(Protocol):
    """A destination for labelled micro-batches. A retried batch keeps the same label."""

    schema: StructType

    def append(self, df: DataFrame, label: str) -> None: ...


def force_evaluation(df: DataFrame) -> None:
    """Evaluate all rows with a no-op write, as a stream only commits state for fully read batches."""
    df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with one directory per batch and idempotent appends.

    Each batch is written to a hidden staging path and then renamed, so it appears atomically.
    """

    location: Location
    schema: StructType
    options: Mapping[str, str] = field(default_factory=dict)

    def append(self, df: DataFrame, label: str) -> None:
        """Write a batch, unless one with the same label already exists."""
        df = conform_to_schema(df, self.schema)
        target = self.location / f"batch-{label}"
        if target.exists():
            force_evaluation(df)
            return
        staging_dir = self.location / "_drafts" / generate_unique_name()
        df.write.options(**self.options).parquet(staging_dir.path)
        staging_dir.move_to(target)

    def labels(self) -> list[str]:
        """Return the sorted labels of the stored batches."""
        return [name.removeprefix("batch-") for name in self.location.names()]

    def read(self, label: str | None = None) -> DataFrame:
        """Read the whole table, or only the batch with the given label."""
        self.location.make_folder()
        folder = self.location / f"batch-{label}" if label else self.location
        return folder.spark.read.schema(self.schema).parquet(
            folder.path, recursiveFileLookup=True
        )


@dataclass(frozen=True)
class ConnectorTable:
    """A table backed by any Spark data source, such as JDBC or a native warehouse connector.

    Delivery is at-least-once because the connector cannot detect retried batches.
    """

    format: str
    schema: StructType
    options: Mapping[str, str] = field(repr=False)

    def setup(self, spark: SparkSession) -> None:
        """Create the table through the connector if it is missing, and validate its column names."""
        empty_df = spark.range(0).to(self.schema)
        empty_df.write.format(self.format).options(**self.options).mode("ignore").save()
        actual_columns = (
            spark.read.format(self.format).options(**self.options).load().columns
        )
        if sorted(map(str.lower, actual_columns)) != sorted(
            map(str.lower, self.schema.names)
        ):
            raise SchemaMismatchError(
                f"expected columns {self.schema.names}, got {actual_columns}"
            )

    def append(self, df: DataFrame, label: str) -> None:
        writer = (
            conform_to_schema(df, self.schema)
            .write.format(self.format)
            .options(**self.options)
        )
        writer.mode("append").save()


@dataclass(frozen=True)
class ConsoleSink:
    """A sink that prints the first rows of each batch instead of storing it."""

    title: str
    schema: StructType

    def append(self, df: DataFrame, label: str) -> None:
        with cached(conform_to_schema(df, self.schema)) as batch_df:
            print(f"{self.title}: {batch_df.count()} rows in batch {label}")
            batch_df.show(truncate=False)


def write_and_read_back(df: DataFrame, location: Location) -> DataFrame:
    """Write a DataFrame as a new Parquet table and read it back."""
    df.write.parquet(location.path)
    return location.spark.read.schema(df.schema).parquet(location.path)


def materialize_with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory to get accurate size stats for join planning.

    Spark broadcasts the table if it is below the broadcast threshold, and shuffles both sides
    otherwise. Without stats, it would start shuffling the other side before an aggregate's size
    is known.
    """
    return write_and_read_back(df, create_workspace(df.sparkSession, "measured"))


def write_partitioned(df: DataFrame, partition_col: str, location: Location) -> None:
    """Write a new table partitioned by ``partition_col``.

    A task only falls back to sorting if it writes to many partitions. Compression is zstd unless
    the session sets a codec, since Spark's default compresses UUIDs poorly.
    """
    codec = df.sparkSession.conf.get(PARQUET_CODEC_KEY, None) or "zstd"
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK)}
    with settings(df.sparkSession, writer_conf):
        writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
            partition_col
        )
        writer.parquet(location.path, compression=codec)


def write_with_quarantine(
    df: DataFrame, is_valid: Column, location: Location
) -> tuple[DataFrame, DataFrame]:
    """Write valid and invalid rows to two new tables in one pass, and read both back.

    The tables are the partition directories ``table=clean`` and ``table=quarantine``.
    """
    target_table = when(is_valid, "clean").otherwise("quarantine")
    write_partitioned(df.withColumn("table", target_table), "table", location)
    clean_table = BatchTable(location / "table=clean", df.schema)
    quarantine_table = BatchTable(location / "table=quarantine", df.schema)
    return clean_table.read(), quarantine_table.read()

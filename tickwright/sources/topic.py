"""Message topics backed by Kafka or by a directory of Parquet files that emulates it."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    current_timestamp,
    element_at,
    lit,
    map_entries,
    map_from_entries,
    monotonically_increasing_id,
    reverse,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.types import MapType

from tickwright.schemas import BINARY, LONG, STRING, TIMESTAMP, build_schema
from tickwright.session import settings
from tickwright.sources.offsets import (
    EARLIEST,
    LATEST,
    StartPosition,
    TopicConsumer,
    filter_from_offsets,
)
from tickwright.sources.tables import (
    get_batch_options,
    repartition_for_parsing,
    stream_parquet,
)
from tickwright.storage.batch_table import BatchTable
from tickwright.storage.location import Location

RECORD_SCHEMA = build_schema(
    partition_id=LONG,
    record_offset=LONG,
    record_key=BINARY,
    payload=BINARY,
    appended_at=TIMESTAMP,
    headers=MapType(STRING, STRING),
)

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
OFFSETS_PER_BATCH = 1 << 33
# Payloads are encoded on send, which uses several times the memory of an Arrow batch. Each row is a
# whole message, so Spark's 10,000-row limit alone would let batch size grow with message size.
PRODUCER_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


class Topic(Protocol):
    """A log of binary messages."""

    def stream(self, checkpoint_root: Location, at_once: bool = False) -> DataFrame:
        """Stream ``RECORD_SCHEMA`` records for queries that checkpoint under ``checkpoint_root``.

        With ``at_once``, a backlog is read in one micro-batch unless the topic's options limit it.
        """

    def send(self, messages: DataFrame, label: str) -> None:
        """Append one record with a null key for each row's ``payload`` and ``headers``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Sends are idempotent per batch label."""

    location: Location
    start: StartPosition = EARLIEST
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self) -> DataFrame:
        """Read all records sent so far."""
        reader = self.location.spark.read.schema(RECORD_SCHEMA)
        return reader.parquet(self._existing().path, recursiveFileLookup=True)

    def stream(self, checkpoint_root: Location, at_once: bool = False) -> DataFrame:
        options = (
            self.options
            if at_once
            else get_batch_options(self.location.spark, self.options)
        )
        options = {"recursiveFileLookup": "true", **options}
        records = stream_parquet(self._existing(), RECORD_SCHEMA, options)
        consumer = TopicConsumer(checkpoint_root / "start-offsets", self.start)
        if self.start != EARLIEST and not consumer.has_saved_offsets():
            consumer.save(consumer.starting_offsets(self.read()))
        if consumer.has_saved_offsets():
            records = filter_from_offsets(records, consumer.saved_offsets())
        return repartition_for_parsing(records)

    def send(self, messages: DataFrame, label: str) -> None:
        base_offset = self._claim_batch_number() * OFFSETS_PER_BATCH
        relative_offset = monotonically_increasing_id() % OFFSETS_PER_BATCH
        records = messages.select(
            spark_partition_id().cast("long").alias("partition_id"),
            (relative_offset + base_offset).alias("record_offset"),
            lit(None).cast("binary").alias("record_key"),
            "payload",
            current_timestamp().alias("appended_at"),
            "headers",
        )
        with settings(messages.sparkSession, PRODUCER_CONF):
            BatchTable(self.location, RECORD_SCHEMA).append(records, label)

    def _claim_batch_number(self) -> int:
        """Allocate a batch number greater than all previous ones, including deleted batches."""
        marker_dir = self.location / "_batch_numbers"
        batch_number = max(
            [
                len(self.location.names()),
                *(int(name) + 1 for name in marker_dir.names()[-1:]),
            ]
        )
        marker_dir.create_file(f"{batch_number:012d}", "")
        return batch_number

    def _existing(self) -> Location:
        if not self.location.exists():
            self.location.make_folder()
        return self.location


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once writes. Requires Spark's Kafka connector package."""

    spark: SparkSession
    servers: str
    name: str
    start: StartPosition = LATEST
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options. Spark ignores ``start`` when resuming a checkpoint."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        if isinstance(self.start, datetime):
            options["startingTimestamp"] = str(round(self.start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = LATEST
        else:
            options["startingOffsets"] = self.start
        return {**options, **self.options, "includeHeaders": "true"}

    def stream(self, checkpoint_root: Location, at_once: bool = False) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.reader_options())
        return from_kafka_schema(reader.load())

    def send(self, messages: DataFrame, label: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        with settings(messages.sparkSession, PRODUCER_CONF):
            to_kafka_schema(messages).write.format("kafka").options(**options).save()


def from_kafka_schema(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to ``RECORD_SCHEMA``, keeping the last value per header key."""
    keys = reverse(col("headers.key"))
    values = reverse(col("headers.value")).cast("array<string>")
    headers = transform(
        array_distinct(keys),
        lambda key: struct(
            key, element_at(values, array_position(keys, key).cast("int"))
        ),
    )
    return df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("payload"),
        col("timestamp").alias("appended_at"),
        map_from_entries(headers).alias("headers"),
    )


def to_kafka_schema(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. The key column is omitted, so keys are null."""
    headers = map_entries("headers").cast("array<struct<key: string, value: binary>>")
    return messages.select(col("payload").alias("value"), headers.alias("headers"))

"""Starting positions and offset tracking for consumers of a stored topic."""

from collections.abc import Callable
from datetime import datetime
from typing import Literal, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tickwright.operators.joins import lookup_join, get_time_range
from tickwright.schemas import LONG, build_schema
from tickwright.storage.batch_table import materialize_with_size_stats
from tickwright.storage.location import Location
from tickwright.storage.versioned_table import VersionedTable

EARLIEST = "earliest"
LATEST = "latest"
StartPosition = Literal["earliest", "latest"] | datetime
Result = TypeVar("Result")

OFFSETS_SCHEMA = build_schema(partition_id=LONG, first_unread=LONG)


def is_start_position(value: object) -> bool:
    """Return whether ``value`` is a valid ``StartPosition``."""
    return value in (EARLIEST, LATEST) or isinstance(value, datetime)


def filter_from_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep the records at or after each partition's ``first_unread`` offset.

    Partitions without an offset are kept in full.
    """
    is_unread = isnull("first_unread") | (col("record_offset") >= col("first_unread"))
    return (
        lookup_join(records, offsets, ["partition_id"], "left")
        .filter(is_unread)
        .drop("first_unread")
    )


class TopicConsumer:
    """Reads a topic in batches. ``start`` applies only until offsets have been committed."""

    def __init__(self, location: Location, start: StartPosition = EARLIEST):
        if not is_start_position(start):
            raise ValueError(
                f"start must be {EARLIEST!r}, {LATEST!r} or a time, got {start!r}"
            )
        self.start = start
        self._offsets = VersionedTable(location, OFFSETS_SCHEMA)

    def has_saved_offsets(self) -> bool:
        return self._offsets.exists()

    def saved_offsets(self) -> DataFrame:
        return self._offsets.read()

    def save(self, offsets: DataFrame) -> None:
        self._offsets.replace(offsets)

    def positions(self, records: DataFrame) -> DataFrame:
        """Return each partition's ``start_offset`` (null if nothing to read) and ``next_offset``."""
        offset = col("record_offset")
        if self.has_saved_offsets():
            records = lookup_join(
                records, self.saved_offsets(), ["partition_id"], "left"
            )
            is_eligible = offset >= coalesce("first_unread", offset)
        elif isinstance(self.start, datetime):
            is_eligible = col("appended_at") >= self.start
        else:
            is_eligible = lit(self.start == EARLIEST)
        return records.groupBy("partition_id").agg(
            F.min(when(is_eligible, offset)).alias("start_offset"),
            (F.max(offset) + 1).alias("next_offset"),
        )

    def starting_offsets(self, records: DataFrame) -> DataFrame:
        """Return the first offset to read in each partition, which may not be written yet."""
        first_unread = coalesce("start_offset", "next_offset").alias("first_unread")
        return self.positions(records).select("partition_id", first_unread)

    def consume(
        self, records: DataFrame, handler: Callable[[DataFrame, DataFrame], Result]
    ) -> Result:
        """Call ``handler(unread, positions)`` and commit the offsets if it succeeds."""
        positions = materialize_with_size_stats(self.positions(records))
        unread = lookup_join(records, positions, ["partition_id"]).filter(
            col("record_offset").between(col("start_offset"), col("next_offset") - 1)
        )
        # Get literal time bounds from a column-pruned scan, so that predicate pushdown lets the
        # full scan skip payloads that were already consumed.
        unread = unread.filter(
            col("appended_at").between(*get_time_range(unread, "appended_at"))
        )
        result = handler(unread.select(*records.columns), positions)
        self.save(
            positions.select("partition_id", col("next_offset").alias("first_unread"))
        )
        return result

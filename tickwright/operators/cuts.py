"""Range boundaries that split skewed keys, too large for one task, into slices of consecutive rows.

Boundaries come from a sample, as in a range partitioner. They affect only which task processes a
row, never the result. Once chosen they are literals in the query plan, so a retried task sees the
same slices and the input needs no checkpoint.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, lit, struct, unix_micros
from pyspark.sql.types import ArrayType, StructType

from tickwright.schemas import TIMESTAMP, build_schema
from tickwright.session import cached, get_shuffle_partitions

# Config key and default for the row count below which a key is not worth splitting.
MIN_SLICE_ROWS = "spark.tickwright.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Slices are hashed to shuffle partitions, so several per partition keep the load balanced.
SLICES_PER_PARTITION = 8
# These cap the sample size and the number of boundaries, regardless of input size.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16

Position = dict[str, Any]


@dataclass(frozen=True)
class Cuts:
    """Slice boundaries: the sorted ``positions`` (key and order values) at which slices start.

    ``crowded`` is true if rows tied at one position fill a slice, which cannot be split further.
    """

    keys: Sequence[str]
    order: Sequence[str]
    schema: StructType
    positions: list[Position]
    crowded: bool

    @classmethod
    def sampled(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Cuts":
        """Choose boundaries by sampling the key and order columns in a single scan."""
        spark = rows.sparkSession
        num_slices = min(
            SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES
        )
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(DEFAULT_MIN_SLICE_ROWS)))
        positions = rows.select(
            *(_to_json_safe_column(rows, name).alias(name) for name in (*keys, *order))
        )
        with cached(
            positions.sample(min(1.0, SAMPLES_PER_SLICE / min_rows), seed=0)
        ) as initial_sample:
            fraction = num_slices * SAMPLES_PER_SLICE / max(1, initial_sample.count())
            sample = initial_sample.sample(min(1.0, fraction), seed=-1).toArrow()
        boundaries = _select_slice_boundaries(sample, keys)
        distinct_boundaries = [position for position, _ in groupby(boundaries)]
        has_duplicates = len(distinct_boundaries) < len(boundaries)
        return cls(
            keys,
            order,
            build_schema(positions.schema),
            distinct_boundaries,
            has_duplicates,
        )

    def number(
        self, rows: DataFrame, name: str, order: Sequence[str] | None = None
    ) -> DataFrame:
        """Add each row's slice number: the count of boundaries at or before it.

        ``order`` overrides the sort columns. The binary search uses one projection per tree level,
        since projections support codegen, whereas a higher-order function would be interpreted.
        """
        node_index = col(name)
        position = col("_position")
        columns = [*self.keys, *(order or self.order)]
        rows = rows.withColumns(
            {name: lit(0), "_position": self._position(rows, columns)}
        )
        for bit in reversed(range(len(self.positions).bit_length())):
            level_boundaries = self._constant(
                self.positions[2**bit - 1 :: 2 ** (bit + 1)], self.schema
            )
            is_at_or_after = (get(level_boundaries, node_index) <= position).eqNullSafe(
                True
            )
            rows = rows.withColumn(name, 2 * node_index + is_at_or_after.cast("int"))
        return rows.drop("_position")

    def divide_key(self, rows: DataFrame, slice_no: Column) -> Column:
        """Return whether either boundary of each row's slice splits that row's key."""
        boundary_keys = self._constant(self.positions, self.schema[: len(self.keys)])
        key = self._position(rows, self.keys)
        matches_lower, matches_upper = (
            get(boundary_keys, i).eqNullSafe(key) for i in (slice_no - 1, slice_no)
        )
        return matches_lower | matches_upper

    def _position(self, rows: DataFrame, columns: Sequence[str]) -> Column:
        position = struct(*(_to_json_safe_column(rows, name) for name in columns))
        return position.cast(self.schema[: len(columns)])

    @staticmethod
    def _constant(positions: list[Position], schema: StructType) -> Column:
        return from_json(lit(json.dumps(positions)), ArrayType(schema))


def _to_json_safe_column(rows: DataFrame, name: str) -> Column:
    """Return the column, converting timestamps to epoch microseconds for lossless JSON encoding."""
    return unix_micros(name) if rows.schema[name].dataType == TIMESTAMP else col(name)


def _select_slice_boundaries(sample: pa.Table, keys: Sequence[str]) -> list[Position]:
    """Return the last position of each slice-sized chunk of the sorted sample that has one key."""
    order = [(name, "ascending") for name in sample.column_names]
    sample = sample.sort_by(order, null_placement="at_start")
    chunk_starts, chunk_ends = (
        sample[offset::SAMPLES_PER_SLICE].to_pylist()
        for offset in (0, SAMPLES_PER_SLICE - 1)
    )
    return [
        end
        for start, end in zip(chunk_starts, chunk_ends)
        if all(start[k] == end[k] for k in keys)
    ]

"""Skew-tolerant joins and table-level aggregates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tickwright.functions.clock import (
    HOUR,
    MICROSECOND,
    interval_index,
    shift_time,
    utc_date,
)

MAX_TIME_SPANS = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, using null-safe key equality.

    There is no broadcast hint: Spark broadcasts ``lookup_df`` if it is below the size threshold.
    Otherwise, adaptive query execution splits a skewed key across tasks, but only if the join has
    its own shuffle on both sides and nothing downstream relies on their partitioning. Joining on a
    struct of the keys guarantees this, even between aggregations on the same keys.
    """
    keyed_lookup = lookup_df.withColumn("_lookup_key", struct(*keys)).drop(*keys)
    keys_match = struct(*keys) == col("_lookup_key")
    condition = keys_match if extra_condition is None else keys_match & extra_condition
    return df.join(keyed_lookup, condition, how).drop("_lookup_key")


def max_subquery(df: DataFrame, col_name: str) -> Column:
    """Return a column's maximum over the whole table as a scalar subquery."""
    return df.select(F.max(col_name)).scalar()


def get_time_range(df: DataFrame, time_col: str) -> tuple[datetime, datetime]:
    """Return a column's min and max timestamps in UTC, or the epoch for both if it has none."""
    epoch = datetime.fromtimestamp(0, UTC)
    min_micros, max_micros = df.select(
        unix_micros(F.min(time_col)), unix_micros(F.max(time_col))
    ).first()
    return (
        epoch + (min_micros or 0) * MICROSECOND,
        epoch + (max_micros or 0) * MICROSECOND,
    )


@dataclass(frozen=True)
class TimeSpans:
    """A few epoch-microsecond ranges, and the UTC dates, that cover a set of timestamps."""

    ranges: Sequence[tuple[int, int]]
    dates: Sequence[str]

    def hold(self, time_col: str) -> Column:
        """Build a predicate matching any range, using literals to allow predicate pushdown."""
        timestamp_ranges = (
            [timestamp_micros(lit(bound)) for bound in bounds] for bounds in self.ranges
        )
        return reduce(
            or_,
            (col(time_col).between(*bounds) for bounds in timestamp_ranges),
            lit(False),
        )


def collect_time_spans(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> TimeSpans:
    """Collect the ranges covering a column's timestamps, padded by ``margin``, for data skipping.

    ``margin`` must be less than a day. One row is collected per non-empty hour. Ranges are split
    only at the ``MAX_TIME_SPANS`` - 1 largest gaps, so a few late rows do not widen them.
    """
    lower = shift_time(F.min(time_col), -margin)
    upper = shift_time(F.max(time_col), margin)
    hourly = df.filter(isnotnull(time_col)).groupBy(interval_index(time_col, HOUR))
    hourly = hourly.agg(
        unix_micros(lower).alias("first"),
        unix_micros(upper).alias("last"),
        array(utc_date(lower), utc_date(F.min(time_col)), utc_date(upper)).cast(
            "array<string>"
        ),
    )
    bounds = sorted(hourly.collect())
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1].last - bounds[i].first
    )
    split_points = sorted({0, *gap_indices[: MAX_TIME_SPANS - 1], len(bounds)})
    ranges = [
        (bounds[start].first, bounds[end - 1].last)
        for start, end in pairwise(split_points)
    ]
    return TimeSpans(ranges, sorted({day for *_, dates in bounds for day in dates}))

"""Ordered computations within keys that are too large for one task.

A plain window sends all rows of a key to one task. Here each key's rows are cut into slices of
consecutive rows. Windows run within slices, and only a few rows per slice are looked at per key
to carry values over the cuts. Results equal those of the plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    last,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tickwright.functions.clock import interval_index
from tickwright.functions.evaluation import pushdown_barrier
from tickwright.operators.cuts import Cuts
from tickwright.operators.joins import lookup_join
from tickwright.operators.scan import Batches, scan_groups
from tickwright.session import get_shuffle_partitions

SLICE_COLUMN = "slice_no"
# Whether a row's key may have more than one slice.
IS_DIVIDED_COLUMN = "is_divided"


class RunningAggregate(NamedTuple):
    """An aggregate whose result over earlier rows can be combined with that over later ones."""

    value: Column
    over_window: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """The sum of the values so far."""
    return RunningAggregate(
        value,
        over_window=F.sum,
        over_group=lambda values, order: F.sum(values),
        combine=lambda earlier, later: coalesce(earlier + later, earlier, later),
    )


def running_max(value: Column) -> RunningAggregate:
    """The greatest value so far."""
    return RunningAggregate(
        value,
        over_window=F.max,
        over_group=lambda values, order: F.max(values),
        combine=greatest,
    )


def running_last(value: Column) -> RunningAggregate:
    """The last value so far that is not null."""
    return RunningAggregate(
        value,
        over_window=lambda values: last(values, ignorenulls=True),
        over_group=lambda values, order: max_by(
            values, when(values.isNotNull(), order)
        ),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


@dataclass(frozen=True)
class SlicedSeries:
    """Rows with a slice number that never falls along the order within a key.

    Keys must not be null. If no key needed cutting there is no slice number, and every method is
    a plain window.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: Cuts | None = None

    @classmethod
    def by_time(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        width: timedelta,
    ) -> "SlicedSeries":
        """Slice by intervals of the first order column, a time.

        This costs nothing extra, and suits rows already reduced to one per instant or interval,
        of which a slice can hold only so many.
        """
        marks = {
            SLICE_COLUMN: interval_index(order[0], width),
            IS_DIVIDED_COLUMN: lit(True),
        }
        return cls(rows.withColumns(marks), keys, order)

    @classmethod
    def by_size(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        fold: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
    ) -> "SlicedSeries":
        """Slice into ranges of bounded size, however the rows bunch up in keys or in time.

        This takes one narrow scan and one shuffle. Only if the copies of one row would fill a
        slice does ``fold`` first merge them, in an aggregation that combines map-side.
        """
        cuts = Cuts.sampled(rows, keys, order)
        return cls.at(cuts, fold(rows) if cuts.crowded else rows)

    @classmethod
    def at(cls, cuts: Cuts, rows: DataFrame) -> "SlicedSeries":
        """Shuffle rows into the slices between cuts, where all later steps find them in place.

        Rows that come with a slice number keep it.
        """
        width = get_shuffle_partitions(rows.sparkSession)
        if not cuts.positions:
            return cls(rows.repartition(width, *cuts.keys), cuts.keys, cuts.order, cuts)
        numbered = (
            rows if SLICE_COLUMN in rows.columns else cuts.number(rows, SLICE_COLUMN)
        )
        # A filter on this stays above the shuffle, so passes with and without it share that.
        divided = pushdown_barrier(cuts.divide_key(numbered, col(SLICE_COLUMN)))
        placed = numbered.repartition(width, *cuts.keys, SLICE_COLUMN).withColumn(
            IS_DIVIDED_COLUMN, divided
        )
        return cls(placed, cuts.keys, cuts.order, cuts)

    @property
    def is_sliced(self) -> bool:
        return SLICE_COLUMN in self.rows.columns

    @property
    def slice_key(self) -> list[str]:
        """The columns to group or partition by, so that no further shuffle is needed."""
        return (
            [*self.keys, SLICE_COLUMN, IS_DIVIDED_COLUMN]
            if self.is_sliced
            else list(self.keys)
        )

    def window(self) -> WindowSpec:
        """The rows of one slice, in order."""
        return Window.partitionBy(*self.slice_key).orderBy(*self.order)

    def with_rows(self, rows: DataFrame) -> "SlicedSeries":
        """The same slices, holding rows derived from the present ones."""
        return replace(self, rows=rows)

    def distinct(self) -> "SlicedSeries":
        """Without repeated rows, which lie in one slice and so need no further shuffle."""
        return self.with_rows(self.rows.distinct())

    def divided(self) -> "SlicedSeries":
        """Only the keys that may have values to carry over a cut."""
        return self.with_rows(self.rows.filter(IS_DIVIDED_COLUMN))

    def running(self, **aggregates: RunningAggregate) -> "SlicedSeries":
        """Add aggregates over the rows of the key up to each row, ties in the order included."""
        frame = self.window().rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return self._accumulate(aggregates, frame)

    def preceding(self, **aggregates: RunningAggregate) -> "SlicedSeries":
        """Add aggregates over the rows of the key before each row. The order must have no ties."""
        frame = self.window().rowsBetween(Window.unboundedPreceding, -1)
        return self._accumulate(aggregates, frame)

    def below(self, **aggregates: RunningAggregate) -> "SlicedSeries":
        """Add aggregates over the rows of the key that are lower in the order, a single integer."""
        frame = self.window().rangeBetween(Window.unboundedPreceding, -1)
        return self._accumulate(aggregates, frame)

    def nearby(
        self, reach: int, columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add window columns that look at most ``reach`` rows back or ahead.

        Rows deeper than that inside their slice are computed there. The others are computed in a
        window over the ends of all slices of the key, which holds the neighbours of each of them.
        """
        within = self.window()
        if not self.is_sliced:
            return self.rows.withColumns(columns(within))
        whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        position = row_number().over(within)
        depth = col("_depth")
        placed = self.rows.withColumn(
            "_depth", least(position, count("*").over(whole) - position + 1)
        )
        across = Window.partitionBy(*self.keys).orderBy(*self.order)
        middles = placed.withColumns(columns(within)).filter(
            ~col(IS_DIVIDED_COLUMN) | (depth > reach)
        )
        margins = placed.filter(col(IS_DIVIDED_COLUMN) & (depth <= 2 * reach))
        ends = margins.withColumns(columns(across)).filter(depth <= reach)
        return middles.unionByName(ends).drop("_depth", SLICE_COLUMN, IS_DIVIDED_COLUMN)

    def scan(
        self,
        walk: Callable[[Batches], Batches],
        needed: Sequence[str],
        schema: StructType,
    ) -> DataFrame:
        """Call ``walk`` once per slice, with the ``needed`` columns of its rows in order."""
        keys = [name for name in self.slice_key if name != IS_DIVIDED_COLUMN]
        # The same sort order as that of the windows, which can then be reused.
        order = [IS_DIVIDED_COLUMN, *self.order] if self.is_sliced else self.order
        return scan_groups(self.rows, keys, order, walk, schema, needed)

    def inherit(self, inherited: DataFrame) -> DataFrame:
        """Join a table with one row for each slice but the first of its key, moving no rows."""
        keys = [*self.keys, SLICE_COLUMN]
        inherited = inherited.drop(IS_DIVIDED_COLUMN)
        if self.cuts is None:
            return self.rows.join(inherited, keys, "left")
        # One row per cut, and the number of cuts has a fixed bound.
        return lookup_join(self.rows, broadcast(inherited), keys, "left")

    def _accumulate(
        self, aggregates: dict[str, RunningAggregate], frame: WindowSpec
    ) -> "SlicedSeries":
        results = {
            name: how.over_window(how.value).over(frame)
            for name, how in aggregates.items()
        }
        if not self.is_sliced:
            return self.with_rows(self.rows.withColumns(results))

        slices = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        earlier_slices = slices.rowsBetween(Window.unboundedPreceding, -1)
        totals = []
        carries = {"_continues": lag(SLICE_COLUMN).over(slices).isNotNull()}
        for name, (value, over_window, over_group, combine) in aggregates.items():
            carry = f"_carried_{name}"
            totals.append(over_group(value, struct(*self.order)).alias(carry))
            carries[carry] = over_window(col(carry)).over(earlier_slices)
            results[name] = combine(col(carry), results[name])

        carried = (
            self.divided()
            .rows.groupBy(*self.slice_key)
            .agg(*totals)
            .withColumns(carries)
        )
        rows = self.inherit(carried.filter("_continues")).withColumns(results)
        return self.with_rows(rows.drop(*carries))

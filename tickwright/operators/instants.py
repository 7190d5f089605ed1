"""Time-series metrics shared by all trades with the same symbol and timestamp."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, unix_micros, when

from tickwright.functions.clock import MICROSECOND, interval_index
from tickwright.operators.cuts import Cuts
from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import IS_DIVIDED_COLUMN, SLICE_COLUMN, SlicedSeries

INSTANT_KEY = ("symbol", "trade_timestamp")


def apply_per_instant(
    trades: DataFrame,
    transform: Callable[[SlicedSeries], DataFrame],
    merged: dict[str, Column],
    keys: Sequence[str] = ("symbol",),
    reach: timedelta = timedelta(0),
) -> DataFrame:
    """Deduplicate trades and add the columns that ``transform`` computes in ``micros`` order.

    ``reach`` is the lookahead (or lookback, if negative) of ``transform`` within a slice. Time is
    bucketed into numbered ``block``s of that length, and slice boundaries fall only between blocks.
    Each slice also gets a copy of the adjacent block it needs, with ``is_own`` set to false.

    This normally takes a single shuffle. If one block of one key would fill a slice, trades are
    pre-aggregated to one row per timestamp using the ``merged`` aggregates, which bounds the rows
    per block, and the results are joined back.
    """
    block = interval_index("trade_timestamp", abs(reach) or MICROSECOND)
    cuts = Cuts.sampled(trades.withColumn("block", block), keys, ["block"])

    def apply_transform(df: DataFrame) -> DataFrame:
        sliced_df = _with_slices(df.withColumn("block", block), cuts, reach).drop(
            "block"
        )
        series = SlicedSeries.at(cuts, sliced_df).distinct()
        time_cols = {"block": block, "micros": unix_micros("trade_timestamp")}
        time_series = replace(
            series, rows=series.rows.withColumns(time_cols), order=["micros"]
        )
        return (
            transform(time_series)
            .filter("is_own")
            .drop("is_own", SLICE_COLUMN, IS_DIVIDED_COLUMN, *time_cols)
        )

    if not cuts.crowded:
        return apply_transform(trades)
    distinct_trades = trades.distinct()
    aggregated = distinct_trades.groupBy(*keys, "trade_timestamp").agg(
        *(expr.alias(name) for name, expr in merged.items())
    )
    return lookup_join(
        distinct_trades,
        apply_transform(aggregated).drop(*merged),
        [*keys, "trade_timestamp"],
    )


def _with_slices(df: DataFrame, cuts: Cuts, reach: timedelta) -> DataFrame:
    """Assign each row to a slice, and replicate it to the adjacent slice if needed there."""
    if cuts.positions:
        df = cuts.number(df, SLICE_COLUMN)
    if not (cuts.positions and reach):
        return df.withColumn("is_own", lit(True))
    df = df.withColumn("reader", col("block") - reach // abs(reach))
    own_slice = col(SLICE_COLUMN)
    reader_slice = col("reader_slice")
    ownership_flags = when(own_slice == reader_slice, lit([True])).otherwise(
        lit([True, False])
    )
    return (
        cuts.number(df, "reader_slice", order=["reader"])
        .withColumn("is_own", explode(ownership_flags))
        .withColumn(
            SLICE_COLUMN, when(col("is_own"), own_slice).otherwise(reader_slice)
        )
        .drop("reader", "reader_slice")
    )

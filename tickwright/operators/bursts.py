"""Sessionize each symbol's trades into bursts separated by an inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, session_window

from tickwright.functions.clock import interval_index, format_interval, shift_time
from tickwright.functions.trade import notional
from tickwright.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema

BURST_SCHEMA = build_schema(
    symbol=STRING,
    burst_start=TIMESTAMP,
    burst_end=TIMESTAMP,
    trade_count=LONG,
    notional=DOUBLE,
)


def sessionize_trades(trades: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate a stream of trades into bursts using session windows."""
    return _aggregate_bursts(
        trades, session_window("trade_timestamp", format_interval(gap))
    )


def compute_partial_bursts(trades: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate trades into tumbling windows of length ``gap``, too short to span two bursts.

    A symbol has at most one partial burst per window, regardless of its trade count.
    """
    return _aggregate_bursts(trades, interval_index("trade_timestamp", gap))


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge partial or complete bursts that overlap or are at most ``gap`` apart."""
    ordered_window = Window.partitionBy("symbol").orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.withColumn(
            "follows_pause", col("burst_start") > shift_time(max_previous_end, gap)
        )
        .withColumn("burst_no", count_if("follows_pause").over(ordered_window))
        .groupBy("symbol", "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("notional").alias("notional"),
        )
        .select(*BURST_SCHEMA.names)
    )


def _aggregate_bursts(trades: DataFrame, time_window: Column) -> DataFrame:
    return (
        trades.groupBy("symbol", time_window)
        .agg(
            F.min("trade_timestamp").alias("burst_start"),
            F.max("trade_timestamp").alias("burst_end"),
            count("*").alias("trade_count"),
            F.sum(notional()).alias("notional"),
        )
        .select(*BURST_SCHEMA.names)
    )

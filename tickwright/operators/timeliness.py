"""Ingestion latency, late data and timestamp gaps in the detail table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    unix_millis,
    zeroifnull,
)

from tickwright.functions.clock import (
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_div,
    floor_time,
    to_micros,
    micros_between,
)
from tickwright.functions.trade import sum_where
from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import SlicedSeries, running_max
from tickwright.operators.percentiles import compute_distribution, percentile
from tickwright.storage.batch_table import materialize_with_size_stats
from tickwright.storage.location import materialize


def compute_latency_percentiles(
    trades: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    slow_threshold: timedelta = 15 * SECOND,
) -> DataFrame:
    """Compute exact percentiles of trade-to-ingest latency in milliseconds, per ingest hour."""
    latencies = trades.filter(isnotnull("trade_timestamp")).select(
        floor_time("ingest_timestamp", HOUR).alias("hour_start"),
        (unix_millis("ingest_timestamp") - unix_millis("trade_timestamp")).alias(
            "latency"
        ),
    )
    latency = col("latency")
    occurrences = col("occurrences")
    return (
        compute_distribution(latencies, ["hour_start"], "latency")
        .groupBy("hour_start")
        .agg(
            F.sum(occurrences).alias("trade_count"),
            *(
                percentile("latency", percent).alias(f"p{percent}_ms")
                for percent in percents
            ),
            F.max(latency).alias("max_ms"),
            sum_where(latency > slow_threshold // MILLISECOND, occurrences).alias(
                "slow_trades"
            ),
            sum_where(latency < 0, occurrences).alias("early_trades"),
        )
    )


def simulate_watermark_drops(
    trades: DataFrame,
    delays_seconds: Sequence[int] = (0, 5, 15, 60, 300, 3600),
    batch_interval: timedelta = 10 * SECOND,
) -> DataFrame:
    """Count the trades and summary groups that the stream would drop for each watermark delay.

    A stream measures lateness from the maximum event time seen before its previous batch. Each
    trade's lag behind that time is computed once, and all delays are evaluated in one aggregation.
    """
    batched_trades = trades.filter(isnotnull("trade_timestamp")).select(
        "symbol",
        "trade_timestamp",
        floor_time("ingest_timestamp", batch_interval).alias("batch"),
    )
    batches = materialize(
        batched_trades.groupBy("batch").agg(F.max("trade_timestamp").alias("newest"))
    )
    max_event_times = materialize_with_size_stats(
        SlicedSeries.by_time(batches, [], ["batch"], DAY)
        .preceding(before_this=running_max(col("newest")))
        .preceding(before_previous=running_max(col("before_this")))
        .rows.select("batch", "before_previous")
    )
    lag = micros_between("trade_timestamp", "before_previous")
    late_counts = [
        count_if(lag >= to_micros(seconds * SECOND)) for seconds in delays_seconds
    ]
    groups = (
        lookup_join(batched_trades, max_event_times, ["batch"])
        .groupBy("symbol", "trade_timestamp")
        .agg(count("*").alias("rows"), array(*late_counts).alias("late"))
    )
    rows, late = col("rows"), col("late")
    outcomes = [
        struct(
            lit(seconds).alias("allowance_seconds"),
            zeroifnull(F.sum(rows)).alias("trade_count"),
            zeroifnull(F.sum(late[index])).alias("late_trades"),
            count_if(late[index] == rows).alias("lost_groups"),
            count_if(late[index].between(1, rows - 1)).alias("damaged_groups"),
        )
        for index, seconds in enumerate(delays_seconds)
    ]
    return groups.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))


def find_timestamp_gaps(
    trades: DataFrame, gap_threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find gaps over ``gap_threshold`` between consecutive trade times and between ingest times.

    No such gap fits inside a bucket of width ``gap_threshold``, so only the first and last
    timestamp of each bucket need to be sorted.
    """
    timestamps = create_map(
        lit("trade"), col("trade_timestamp"), lit("ingest"), col("ingest_timestamp")
    )
    buckets = (
        trades.select(explode(timestamps).alias("clock_name", "time"))
        .filter(isnotnull("time"))
        .groupBy("clock_name", floor_time("time", gap_threshold).alias("cell"))
        .agg(F.min("time").alias("gap_end"), F.max("time").alias("last"))
    )
    series = SlicedSeries.by_time(materialize(buckets), ["clock_name"], ["cell"], DAY)
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        series.preceding(gap_start=running_max(col("last")))
        .rows.filter(gap_micros > to_micros(gap_threshold))
        .select("clock_name", "gap_start", "gap_end")
        .withColumn("gap_seconds", floor_div(gap_micros, to_micros(SECOND)))
    )

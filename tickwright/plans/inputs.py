"""Input readers and replay helpers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickwright.functions.clock import floor_div, to_micros, micros_between
from tickwright.operators.joins import get_time_range
from tickwright.sources.replay import BatchReplayer
from tickwright.sources.tables import (
    get_max_batch_bytes,
    read_table,
    repartition_for_parsing,
    stream_table,
    get_table_location,
)
from tickwright.storage.location import Location


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a payload table as a batch, repartitioned for parallel parsing."""
    return repartition_for_parsing(read_table(spark, data_dir, table_name))


def stream_for_parsing(
    spark: SparkSession, data_dir: str, table_name: str, at_once: bool = False
) -> DataFrame:
    """Read a payload table as a stream, repartitioned for parallel parsing."""
    return repartition_for_parsing(stream_table(spark, data_dir, table_name, at_once))


def replay_in_halves(
    spark: SparkSession, data_dir: str, location: Location
) -> BatchReplayer:
    """Build a topic replayer: batch 0 up to the midpoint of the time range, batch 1 after it."""
    records = read_table(spark, data_dir, "topic_records")
    min_ts, max_ts = get_time_range(records, "appended_at")
    return BatchReplayer(
        records, col("appended_at") > min_ts + (max_ts - min_ts) // 2, location
    )


def replay_in_arrival_order(
    spark: SparkSession, data_dir: str, location: Location
) -> BatchReplayer:
    """Build a replayer that batches trades by ingest time, regardless of file order.

    Batches cover equal time intervals, sized to hold roughly the maximum bytes per batch.
    """
    trades = read_table(spark, data_dir, "trades")
    min_ts, max_ts = get_time_range(trades, "ingest_timestamp")
    num_batches = (
        get_table_location(spark, data_dir, "trades").size()
        // get_max_batch_bytes(spark)
        + 1
    )
    elapsed_micros = micros_between(lit(min_ts), "ingest_timestamp")
    return BatchReplayer(
        trades,
        floor_div(elapsed_micros, to_micros(max_ts - min_ts) // num_batches + 1),
        location,
    )

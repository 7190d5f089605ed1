"""Topic health checks: offsets, timestamp order, redeliveries, throughput and consumer progress."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    row_number,
    sha2,
    unhex,
    zeroifnull,
)

from tickwright.functions.clock import MINUTE, floor_time
from tickwright.operators.messages import decode_records
from tickwright.operators.ordered import SlicedSeries, running_last


def audit_offsets(records: DataFrame) -> DataFrame:
    """Count offset gaps, out-of-order timestamps and redelivered payloads per partition."""
    offset = col("record_offset")
    metadata = records.select("partition_id", offset, "appended_at")
    with_previous = SlicedSeries.by_size(
        metadata, ["partition_id"], ["record_offset"]
    ).preceding(
        previous_offset=running_last(offset),
        previous_time=running_last(col("appended_at")),
    )
    offset_stats = with_previous.rows.groupBy("partition_id").agg(
        count("*").alias("record_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset - col("previous_offset") > 1).alias("hole_count"),
        (F.max(offset) - F.min(offset) - count("*") + 1).alias("missing_offsets"),
        count_if(col("appended_at") < col("previous_time")).alias("time_reversals"),
    )
    return offset_stats.join(
        _count_redeliveries(records), "partition_id", "left"
    ).fillna({"redelivered": 0})


def _count_redeliveries(records: DataFrame) -> DataFrame:
    """Count each partition's records whose payload was already delivered on any partition.

    Hashes are shuffled instead of payloads, and a payload has one row per partition in the window.
    """
    deliveries = (
        records.filter(isnotnull("payload"))
        .groupBy(unhex(sha2("payload", 256)).alias("digest"), "partition_id")
        .agg(count("*").alias("records"), F.min("appended_at").alias("first_at"))
    )
    rank = row_number().over(
        Window.partitionBy("digest").orderBy("first_at", "partition_id")
    )
    return (
        deliveries.withColumn("repeats", col("records") - (rank == 1).cast("long"))
        .groupBy("partition_id")
        .agg(F.sum("repeats").alias("redelivered"))
    )


def compute_throughput(records: DataFrame) -> DataFrame:
    """Compute record, byte and trade counts and the share of records, per minute and partition."""
    minute_total = F.sum("record_count").over(Window.partitionBy("minute_start"))
    return (
        decode_records(records)
        .groupBy(
            floor_time("appended_at", MINUTE).alias("minute_start"), "partition_id"
        )
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("message")).alias("undecodable_records"),
            zeroifnull(F.sum(length("payload"))).alias("payload_bytes"),
            zeroifnull(F.sum(array_size("message.data"))).alias("trade_count"),
        )
        .withColumn("record_share", col("record_count") / minute_total)
    )


def build_consumption_report(
    records: DataFrame, consumed: DataFrame, positions: DataFrame
) -> DataFrame:
    """Report a consumer's positions, records read and skipped, and trades read per partition."""
    stored_counts = records.groupBy("partition_id").agg(count("*").alias("stored"))
    consumed_counts = (
        decode_records(consumed)
        .groupBy("partition_id")
        .agg(
            count("*").alias("read"), F.sum(array_size("message.data")).alias("trades")
        )
    )
    return (
        positions.join(stored_counts, "partition_id")
        .join(consumed_counts, "partition_id", "left")
        .select(
            *positions.columns,
            zeroifnull("read").alias("record_count"),
            (col("stored") - zeroifnull("read")).alias("skipped_records"),
            zeroifnull("trades").alias("trade_count"),
        )
    )

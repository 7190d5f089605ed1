"""Data quality checks for the feed and the topic."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators.feed_health import (
    compute_connection_health,
    compute_delivery_coverage,
    detect_schema_drift,
)
from tickwright.operators.subscriptions import validate_tickers
from tickwright.operators.topic_health import audit_offsets, compute_throughput
from tickwright.plans.inputs import read_for_parsing
from tickwright.sources.tables import read_table


def feed_connection_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify feed connections that stall or send duplicate or malformed frames.

    Returns one row per connection, including those without frames, with its frame counts by type,
    trade count, consecutive duplicate count and longest idle period.
    """
    frames = read_for_parsing(spark, data_dir, "feed_messages")
    return compute_connection_health(
        frames, read_table(spark, data_dir, "ticker_lists")
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in the feed, such as new fields or changed types.

    Returns one row per key and JSON type seen in frames or their trades, with its frame count, its
    first and last seen times and whether the envelope schema declares it.
    """
    return detect_schema_drift(read_for_parsing(spark, data_dir, "feed_messages"))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each connection's subscriptions with the symbols it received.

    Returns one row per connection and symbol, with a status of 'delivering', 'silent' (subscribed
    but no trades received) or 'unsubscribed' (trades received without a subscription).
    """
    validated_tickers = validate_tickers(
        read_table(spark, data_dir, "ticker_lists"),
        read_table(spark, data_dir, "symbol_lookups"),
    )
    return compute_delivery_coverage(
        read_for_parsing(spark, data_dir, "feed_messages"), validated_tickers
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the topic for lost, reordered and redelivered records.

    Returns one row per partition, reporting offset gaps, out-of-order append timestamps and
    payloads that were already delivered on any partition.
    """
    return audit_offsets(read_table(spark, data_dir, "topic_records"))


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure topic throughput to size batches and detect partition skew.

    Returns one row per minute and partition, with its record, byte and trade counts and its share
    of that minute's total.
    """
    return compute_throughput(read_for_parsing(spark, data_dir, "topic_records"))

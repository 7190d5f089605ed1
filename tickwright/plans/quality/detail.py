"""Data quality checks for the stored detail table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.operators import duplicates, profiles, tape, timeliness
from tickwright.sources.tables import read_table
from tickwright.storage.batch_table import write_and_read_back, write_with_quarantine
from tickwright.storage.location import create_workspace


def detail_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate trades and quarantine the invalid rows.

    Returns each row's verdict: 'ok', or the first failed check on symbol, time, price or volume.
    Also writes the valid rows, the quarantined rows and the counts per verdict.
    """
    workspace = create_workspace(spark, "validation")
    trades_with_verdict = profiles.with_verdict(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )
    valid_trades, quarantined_trades = write_with_quarantine(
        trades_with_verdict, col("verdict") == "ok", workspace / "trades"
    )
    verdicts = valid_trades.unionByName(quarantined_trades).select("uuid", "verdict")
    write_and_read_back(
        verdicts.groupBy("verdict").count(), workspace / "verdict_counts"
    )
    return verdicts


def detail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the detail table's columns by day to catch feed problems early.

    Returns one row per load date and column, with its null count, its distinct count and the
    frequency of its most common value.
    """
    return profiles.profile_columns(read_table(spark, data_dir, "trades"))


def trade_fingerprint_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades by content, since resent and retried trades get new uuids.

    Returns one row per distinct trade, with a deterministic fingerprint, the ingest metadata of its
    first arrival and its number of occurrences.
    """
    return duplicates.deduplicate_by_content(read_table(spark, data_dir, "trades"))


def doubled_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that a non-idempotent sink probably wrote twice.

    Returns one row per batch in which every trade appears under at least two uuids.
    """
    return duplicates.find_duplicated_batches(read_table(spark, data_dir, "trades"))


def ingest_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detail table's ingest latency by hour.

    Returns one row per ingest hour, with exact percentiles of trade-to-ingest latency and counts of
    trades that took over 15 seconds or had a future timestamp.
    """
    return timeliness.compute_latency_percentiles(read_table(spark, data_dir, "trades"))


def lateness_allowance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the summary stream's data loss under different watermark delays.

    Returns one row per delay, from zero to one hour, with counts of the trades that would be dropped
    and the groups that would be missing or incomplete as a result.
    """
    return timeliness.simulate_watermark_drops(read_table(spark, data_dir, "trades"))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages to identify periods that need a backfill.

    Returns one row per gap of more than five minutes across all symbols, in either trade time
    (nothing captured) or ingest time (nothing loaded).
    """
    return timeliness.find_timestamp_gaps(read_table(spark, data_dir, "trades"))


def tape_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the detail table against the tape.

    Trades are matched one-to-one on symbol, millisecond timestamp, price and volume. Returns one row
    per symbol and hour covered by the tape, with the matched count and each side's unmatched count.
    """
    return tape.reconcile(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "tape_reports"),
    )

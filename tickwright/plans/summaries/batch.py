"""Batch jobs that compute mean notional value (price times volume) from stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickwright.maintenance.summaries import rebuild_summary
from tickwright.operators.summary import (
    summarize_revisions,
    summarize,
    compute_trailing_mean,
)
from tickwright.plans.inputs import read_for_parsing
from tickwright.sources.mapping import JsonNumber, TradeMapping, map_to_trades
from tickwright.sources.tables import read_table
from tickwright.storage.location import create_workspace

EVENT_TO_TRADE_MAPPING = TradeMapping(
    symbol="event_type", price="value", volume=JsonNumber("props", "k"), time="ts"
)


def summary_batch_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the summary from the detail table, including late-arriving trades.

    Returns one row per symbol and trade timestamp, with its mean notional and trade count. The
    result overwrites the summary table.
    """
    trades = read_table(spark, data_dir, "trades")
    return rebuild_summary(trades, create_workspace(spark, "rebuilt-summary"))


def summary_latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the summary's current state from its revision log.

    Returns one row per group: its latest revision, its initial mean, and the number of batches in
    which it was written.
    """
    return summarize_revisions(read_table(spark, data_dir, "summary_log"))


def mapped_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the events table to trades and summarize it, as an example of integrating a new source.

    ``EVENT_TO_TRADE_MAPPING`` defines the column mapping. Returns one row per symbol and
    millisecond.
    """
    trades = map_to_trades(
        read_for_parsing(spark, data_dir, "events"), EVENT_TO_TRADE_MAPPING
    )
    return summarize(trades, trade_count=count("*"))


def notional_trailing_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean notional over a trailing 15-second window per symbol.

    Returns one row per distinct trade, with the trade count and mean notional of its window. Both
    bounds are inclusive, so a symbol's trades with the same timestamp get the same results.
    """
    return compute_trailing_mean(read_table(spark, data_dir, "trades"))

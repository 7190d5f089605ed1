"""Jobs that maintain keyed tables from incremental loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.functions.clock import DAY
from tickwright.maintenance.candles import MinuteCandleTable
from tickwright.maintenance.loads import split_into_daily_loads
from tickwright.maintenance.summaries import CurrentSummaryTable, SummaryLogTable
from tickwright.maintenance.symbol_history import SymbolHistoryTable
from tickwright.maintenance.tape import TapeTradeTable
from tickwright.operators.joins import get_time_range
from tickwright.sources.replay import BatchReplayer
from tickwright.sources.tables import read_table
from tickwright.storage.location import create_workspace
from tickwright.streaming.runner import ZERO_INTERVAL_TRIGGER, start_stream


def summary_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily loads of revisions into the current summary table.

    Returns one row per group, with the time it was first written. The earliest load is merged again
    at the end to simulate a replay, which must be a no-op.
    """
    summary_table = CurrentSummaryTable(create_workspace(spark, "current-summary"))
    revisions = read_table(spark, data_dir, "summary_log")
    daily_loads = list(split_into_daily_loads(revisions, "ingest_timestamp").values())
    for daily_load in daily_loads + daily_loads[:1]:
        summary_table.merge(daily_load)
    return summary_table.read()


def summary_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the summary log's closed days to their latest revisions while its stream is running.

    Compaction starts at noon on the last load date, and the afternoon's rows are appended before it
    is published. Returns the whole table, which retains every revision for open days and all
    concurrently appended rows.
    """
    workspace = create_workspace(spark, "summary-log")
    summary_table = SummaryLogTable(workspace / "table")
    revisions = read_table(spark, data_dir, "summary_log")
    _, max_ts = get_time_range(revisions, "ingest_timestamp")
    noon = max_ts.replace(hour=12, minute=0, second=0, microsecond=0)
    replayer = BatchReplayer(
        revisions, col("ingest_timestamp") >= noon, workspace / "loads"
    )
    query = start_stream(
        replayer.stream(),
        summary_table.append,
        workspace / "checkpoint",
        ZERO_INTERVAL_TRIGGER,
    )
    try:
        replayer.release(0)
        query.processAllAvailable()
        publish_compaction = summary_table.begin_compaction(noon)
        replayer.release(1)
        query.processAllAvailable()
        publish_compaction()
    finally:
        query.stop()
    return summary_table.read()


def tape_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily loads of tape reports, applying corrections and cancellations.

    Returns the highest revision of each trade that is not cancelled, regardless of the order in
    which the revisions arrived.
    """
    tape_table = TapeTradeTable(create_workspace(spark, "tape-trades"))
    reports = read_table(spark, data_dir, "tape_reports")
    for load_date, daily_load in split_into_daily_loads(reports, "reported_at").items():
        tape_table.merge(daily_load, load_date.isoformat())
    return tape_table.read()


def bars_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh minute candles incrementally from daily trade loads, without rereading earlier days.

    A late trade updates the candle it belongs to. Returns one row per symbol and minute, with the
    last load that changed it.
    """
    candle_table = MinuteCandleTable(create_workspace(spark, "candles"))
    candle_table.catch_up(read_table(spark, data_dir, "trades"))
    return candle_table.read()


def symbol_description_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track symbol descriptions as a slowly changing dimension (SCD Type 2).

    Returns one row per version, valid until the next begins. The table is built from older symbol
    lookups, and then the last day's lookups are merged in.
    """
    history_table = SymbolHistoryTable(create_workspace(spark, "symbol-history"))
    lookups = read_table(spark, data_dir, "symbol_lookups")
    _, max_ts = get_time_range(lookups, "looked_up_at")
    history_table.merge(lookups.filter(col("looked_up_at") <= max_ts - DAY))
    history_table.merge(lookups.filter(col("looked_up_at") > max_ts - DAY))
    return history_table.read()

"""Maintenance jobs that run on a stored copy of the detail table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from tickwright.functions.clock import DAY, interval_index
from tickwright.maintenance.detail import PartitionedDetailTable
from tickwright.schemas import DATE, DOUBLE, LONG, build_schema
from tickwright.sources.replay import BatchReplayer
from tickwright.sources.tables import read_table
from tickwright.storage.location import create_workspace
from tickwright.streaming.runner import AVAILABLE_NOW_TRIGGER, drain, start_stream

EPOCH = date(1970, 1, 1)
NIGHTLY_REPORT_SCHEMA = build_schema(
    load_date=DATE,
    loaded_rows=LONG,
    detail_rows=LONG,
    history_groups=LONG,
    history_trades=LONG,
    history_notional=DOUBLE,
)


def detail_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files produced by streaming writes and drop duplicate rows.

    The new table is partitioned by trade date and published only if it contains every uuid. Returns
    one row per date, with row counts before and after, symbol count, time range and file count.
    """
    detail_table = PartitionedDetailTable(create_workspace(spark, "compaction"))
    trades = read_table(spark, data_dir, "trades")
    detail_table.compact(trades)
    return detail_table.compaction_report(trades)


def detail_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill trades that appear on the tape but were not captured.

    A tape trade is missing if no stored trade matches its symbol, price and volume within one
    second. Returns the inserted rows, which keep their ``trade_ref`` so that reruns are idempotent.
    """
    detail_table = PartitionedDetailTable(create_workspace(spark, "backfill"))
    detail_table.append(read_table(spark, data_dir, "trades"))
    detail_table.backfill(read_table(spark, data_dir, "tape_reports"))
    return detail_table.backfilled().select(
        "trade_ref", "symbol", "trade_timestamp", "price", "volume"
    )


def detail_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trades older than three days into hourly totals to limit the detail table's size.

    Returns one row per symbol and hour in each tier ('history' or 'detail'). The counts across both
    tiers add up to the original row count.
    """
    detail_table = PartitionedDetailTable(create_workspace(spark, "retention"))
    detail_table.append(read_table(spark, data_dir, "trades"))
    detail_table.expire()
    return detail_table.totals_by_tier()


def detail_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily streaming loads into a detail table, each followed by nightly maintenance.

    Maintenance drops duplicates, rolls up trades older than three days into hourly totals and
    deletes their files. To exercise recovery, the last run stops before the delete and restarts.
    Returns one row per load date, with the number of rows loaded and the resulting totals for the
    detail and history tables.
    """
    workspace = create_workspace(spark, "lifecycle")
    detail_table = PartitionedDetailTable(workspace)
    trades = read_table(spark, data_dir, "trades")
    replayer = BatchReplayer(
        trades, interval_index("ingest_timestamp", DAY), workspace / "loads"
    )
    checkpoint = workspace / "checkpoint"
    report_rows = []
    for epoch_day in (epoch_days := replayer.waiting()):
        replayer.release(epoch_day)
        query = start_stream(
            replayer.stream(), detail_table.append, checkpoint, AVAILABLE_NOW_TRIGGER
        )
        drain(query)
        load_date = EPOCH + epoch_day * DAY
        if epoch_day == epoch_days[-1]:
            detail_table.compact()
            detail_table.total_expired(today=load_date)
        detail_table.upkeep(load_date)
        history_stats = detail_table.history_totals().select(
            count("*"), zeroifnull(F.sum("trade_count")), zeroifnull(F.sum("notional"))
        )
        loaded_rows = sum(progress.numInputRows for progress in query.recentProgress)
        report_rows.append(
            (
                load_date,
                loaded_rows,
                detail_table.read().count(),
                *history_stats.first(),
            )
        )
    return spark.createDataFrame(report_rows, NIGHTLY_REPORT_SCHEMA)

"""The streaming summary job and its windowed variants, run over entire tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tickwright.functions.clock import HOUR, SECOND, floor_time, interval_index
from tickwright.operators.messages import decode_records, explode_trades
from tickwright.operators.summary import SUMMARY_KEY, get_latest_revisions, summarize
from tickwright.plans.inputs import replay_in_halves, stream_for_parsing
from tickwright.schemas import (
    LONG,
    SUMMARY_SCHEMA,
    SUMMARY_GROUP_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from tickwright.sources.replay import BatchReplayer
from tickwright.sources.tables import read_table, stream_table
from tickwright.sources.topic import FolderTopic
from tickwright.storage.batch_table import BatchTable, write_and_read_back
from tickwright.storage.location import create_workspace
from tickwright.streaming.live_tables import windowed_means
from tickwright.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    drain,
    start_stream,
)
from tickwright.streaming.summary import (
    FUTURE_TRADE_SCHEMA,
    RECORD_METADATA_SCHEMA,
    LateDropLog,
    split_future_trades,
    start_closed_groups_stream,
    start_summary_stream,
)


def trade_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the summary table from the topic and return each group's latest revision.

    Trades are grouped by symbol and exact millisecond, and aggregated to the unweighted mean of
    price times volume. The topic is read in a single micro-batch, so no trade is dropped as late.
    """
    workspace = create_workspace(spark, "summary")
    summary = BatchTable(workspace / "summary", SUMMARY_SCHEMA)
    records = stream_for_parsing(spark, data_dir, "topic_records", at_once=True)
    trades = explode_trades(decode_records(records))
    drain(
        start_summary_stream(
            trades, summary, workspace / "checkpoint", trigger=AVAILABLE_NOW_TRIGGER
        )
    )
    return get_latest_revisions(summary.read())


def summary_changelog_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the changelog that a live summary job would have written, with late data dropped.

    The topic is replayed one hour per micro-batch. Returns one row per batch and updated group. The
    number of groups dropped as late in each batch is stored alongside the table.
    """
    changelog = replay_hourly(read_table(spark, data_dir, "topic_records"))
    return changelog.read().select("batch_hour", *SUMMARY_GROUP_SCHEMA.names)


def replay_hourly(records: DataFrame) -> BatchTable:
    """Run the summary job with one micro-batch per hour of records and return its output table."""
    workspace = create_workspace(records.sparkSession, "changelog")
    changelog = BatchTable(
        workspace / "summary", build_schema(SUMMARY_SCHEMA, batch_hour=TIMESTAMP)
    )
    checkpoint = workspace / "checkpoint"
    replayer = BatchReplayer(
        records, interval_index("appended_at", HOUR), workspace / "topic"
    )

    decoded = decode_records(
        FolderTopic(replayer.inbox).stream(checkpoint, at_once=True)
    )
    query = start_summary_stream(
        explode_trades(decoded, "appended_at"),
        changelog,
        checkpoint,
        trigger=ZERO_INTERVAL_TRIGGER,
        batch_hour=F.max(floor_time("appended_at", HOUR)),
    )
    late_drop_log = LateDropLog(query)
    try:
        for hour in replayer.waiting():
            replayer.release(hour)
            query.processAllAvailable()
            late_drop_log.poll()
    finally:
        query.stop()
    write_and_read_back(late_drop_log.report(workspace.spark), workspace / "late_drops")
    return changelog


def summary_future_trade_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a day of clock-skewed trades, keeping future-dated ones from moving the watermark.

    The records are replayed one hour per micro-batch. Trades timestamped more than 15 seconds after
    their arrival are quarantined; the rest are summarized or dropped as usual. Returns one row per
    group in the 'summary' or the 'quarantine', with its trade count and mean notional.
    """
    workspace = create_workspace(spark, "guarded-summary")
    summary = BatchTable(
        workspace / "summary", build_schema(SUMMARY_SCHEMA, trade_count=LONG)
    )
    quarantine = BatchTable(workspace / "future_trades", FUTURE_TRADE_SCHEMA)
    records = read_table(spark, data_dir, "misdated_records")
    checkpoint_root = workspace / "checkpoints"
    replayer = BatchReplayer(
        records, interval_index("appended_at", HOUR), workspace / "topic"
    )

    decoded = decode_records(
        FolderTopic(replayer.inbox).stream(checkpoint_root, at_once=True)
    )
    trades, future_trades = split_future_trades(
        explode_trades(decoded, *RECORD_METADATA_SCHEMA.names)
    )
    count_agg = {"trade_count": count("*")}
    query = start_summary_stream(
        trades,
        summary,
        checkpoint_root / "summary",
        trigger=ZERO_INTERVAL_TRIGGER,
        **count_agg
    )
    try:
        for hour in replayer.waiting():
            replayer.release(hour)
            query.processAllAvailable()
    finally:
        query.stop()
    drain(
        start_stream(
            future_trades,
            quarantine.append,
            checkpoint_root / "future-trades",
            AVAILABLE_NOW_TRIGGER,
        )
    )

    groups_by_table = {
        "summary": get_latest_revisions(summary.read()),
        "quarantine": summarize(quarantine.read(), **count_agg),
    }
    output_columns = (*SUMMARY_KEY, "trade_count", "price_volume_multiply")
    labelled_dfs = (
        df.select(lit(name).alias("stored_in"), *output_columns)
        for name, df in groups_by_table.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def trade_summary_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test checkpoint recovery by restarting the summary job halfway through the topic.

    Returns each group's latest mean and trade count, which must include the trades from both runs.
    """
    workspace = create_workspace(spark, "summary-drill")
    summary = BatchTable(
        workspace / "summary", build_schema(SUMMARY_SCHEMA, trade_count=LONG)
    )
    checkpoint = workspace / "checkpoint"
    replayer = replay_in_halves(spark, data_dir, workspace / "topic")
    for batch_number in replayer.waiting():
        replayer.release(batch_number)
        query = start_summary_stream(
            explode_trades(
                decode_records(FolderTopic(replayer.inbox).stream(checkpoint))
            ),
            summary,
            checkpoint,
            lateness=None,
            trigger=AVAILABLE_NOW_TRIGGER,
            trade_count=count("*"),
        )
        drain(query)
    return get_latest_revisions(summary.read()).select(
        *SUMMARY_GROUP_SCHEMA.names, "trade_count"
    )


def summary_closed_groups_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce a summary without revisions, for append-only consumers.

    A group is emitted once event time has advanced 15 seconds past it. Groups that are still open
    remain in checkpointed state until the next run.
    """
    workspace = create_workspace(spark, "closed-groups")
    closed_groups = BatchTable(workspace / "closed_groups", SUMMARY_GROUP_SCHEMA)
    trades = stream_table(spark, data_dir, "trades", at_once=True)
    checkpoint = workspace / "checkpoint"
    drain(
        start_closed_groups_stream(
            trades, closed_groups, checkpoint, trigger=AVAILABLE_NOW_TRIGGER
        )
    )
    return closed_groups.read()


def _stream_windows(
    spark: SparkSession, data_dir: str, slide: timedelta | None
) -> DataFrame:
    trades = stream_table(spark, data_dir, "trades")
    return windowed_means(
        trades, create_workspace(spark, "windows"), slide=slide
    ).catch_up()


def notional_tumbling_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean notional over 15-second tumbling windows.

    Returns one row per symbol and non-empty window. Non-finite values are included in the trade
    count but excluded from the mean.
    """
    return _stream_windows(spark, data_dir, slide=None)


def notional_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's mean notional over 15-second windows that slide every 5 seconds.

    The overlap smooths the series: every trade falls into three windows.
    """
    return _stream_windows(spark, data_dir, slide=5 * SECOND)

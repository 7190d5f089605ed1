"""Jobs that stream all available input from the data directory into live tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwright.plans.inputs import replay_in_arrival_order, stream_for_parsing
from tickwright.sources.tables import read_table, stream_table
from tickwright.storage.location import Location, create_workspace
from tickwright.streaming import live_tables, tape_matching, watchers
from tickwright.streaming.live_tables import LiveTable


def live_candles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute candles directly from feed frames, bypassing the topic and the detail table.

    Returns one row per symbol and minute. Late trades update their candle, so the result does not
    depend on arrival order.
    """
    frames = stream_for_parsing(spark, data_dir, "feed_messages")
    return live_tables.start_minute_candles(
        frames, create_workspace(spark, "live-candles")
    ).catch_up()


def last_price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of current quotes, with the latest trade for each symbol.

    Trades are ordered by event time, so a late trade is counted but does not replace a newer quote.
    """
    trades = stream_table(spark, data_dir, "trades")
    return live_tables.last_prices(
        trades, create_workspace(spark, "last-prices")
    ).catch_up()


def trade_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's trades into bursts of activity.

    A burst ends after a gap of more than 15 seconds, and a late trade may merge two bursts. Returns
    one row per burst, including open ones, with its time range, trade count and value.
    """
    trades = stream_table(spark, data_dir, "trades")
    return live_tables.bursts(trades, create_workspace(spark, "bursts")).catch_up()


def venue_turnover_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover by venue from the trade stream.

    Returns one row per five-minute window, venue and quote asset, with the most frequently traded
    symbol. Symbols missing from the instruments table are counted under null keys, with no turnover.
    """
    turnover_table = live_tables.start_venue_turnover(
        stream_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
        create_workspace(spark, "venue-turnover"),
    )
    return turnover_table.catch_up()


def tape_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tape reports to captured trades, regardless of which arrives first.

    Returns one row per initial report and matching trade within one second, with the difference
    between their timestamps. An unmatched report yields one row with a null uuid.
    """
    match_table = tape_matching.start_tape_matching(
        stream_table(spark, data_dir, "tape_reports"),
        stream_table(spark, data_dir, "trades"),
        create_workspace(spark, "tape-matches"),
    )
    return match_table.catch_up()


def _replay_to_monitor(
    spark: SparkSession,
    data_dir: str,
    start_monitor: Callable[[DataFrame, Location], LiveTable],
) -> DataFrame:
    """Replay the stored trades through a monitor in arrival order and return its output."""
    workspace = create_workspace(spark, start_monitor.__name__)
    replayer = replay_in_arrival_order(spark, data_dir, workspace / "trades")
    table = start_monitor(replayer.stream(), workspace)
    for batch_id in replayer.waiting():
        replayer.release(batch_id)
        table.catch_up()
    return table.read()


def trade_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and retried trades as they arrive.

    A trade is dropped if one with identical content arrived in the preceding ten minutes. Older
    trades are evicted to keep state bounded.
    """
    return _replay_to_monitor(spark, data_dir, watchers.deduplicated_trades)


def price_jump_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on significant price moves, without repeating the alert for small fluctuations.

    Returns one row per trade that deviates by more than 1% from its symbol's anchor price. Each
    such trade sets the new anchor price. Out-of-order trades are ignored.
    """
    return _replay_to_monitor(spark, data_dir, watchers.price_jump_alerts)


def silent_symbol_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on inactive symbols to detect dropped subscriptions.

    Returns one row per gap of more than 30 minutes in a symbol's ingest time. The alert is written
    as soon as the timeout expires and is closed when the symbol's trades resume.
    """
    return _replay_to_monitor(spark, data_dir, watchers.silence_alerts)

"""Jobs that validate ticker subscriptions, filter trades by them and report unknown tickers."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import subscriptions
from tickwright.sources.tables import read_table
from tickwright.storage.location import create_workspace
from tickwright.streaming.producer import TickerCheck


def subscribe_valid_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each connection's tickers and build subscribe requests for the valid ones.

    Returns one row per ticker list entry. An entry gets a subscribe request only if its latest
    symbol lookup returned an exact match. Requests, rejected tickers and malformed lists are stored.
    """
    workspace = create_workspace(spark, "subscriptions")
    ticker_lists = read_table(spark, data_dir, "ticker_lists")
    lookups = read_table(spark, data_dir, "symbol_lookups")
    check = TickerCheck.run(ticker_lists, lookups, workspace)
    return check.requests.unionByName(check.refused)


def subscribed_symbol_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the detail table to the requested symbols.

    A trade is kept unchanged if its symbol is in any connection's ticker list and in ``instruments``.
    """
    subscribed_trades = subscriptions.filter_subscribed_trades(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "ticker_lists"),
        read_table(spark, data_dir, "instruments"),
    )
    return subscribed_trades.select(
        "uuid", "symbol", "trade_timestamp", "price", "volume"
    )


def unknown_ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find typos in the ticker lists.

    Returns one row per requested ticker missing from ``instruments``, with its connection count,
    first request time, and the nearest symbol if one is within two edits.
    """
    return subscriptions.find_unknown_tickers(
        read_table(spark, data_dir, "ticker_lists"),
        read_table(spark, data_dir, "instruments"),
    )

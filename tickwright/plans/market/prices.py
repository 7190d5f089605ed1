"""Jobs that compute metrics from each symbol's tick-level trades."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import prices
from tickwright.sources.tables import read_table


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) as a benchmark for each trade.

    Returns one row per distinct trade, with its symbol's cumulative volume and VWAP since midnight
    UTC.
    """
    return prices.compute_intraday_vwap(read_table(spark, data_dir, "trades"))


def hourly_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP), which needs no volume data.

    Returns one row per symbol and hour with trades. Each price is carried forward until the next
    trade, including across hour boundaries.
    """
    return prices.compute_hourly_twap(read_table(spark, data_dir, "trades"))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute markouts to measure each trade's price impact.

    Returns one row per distinct trade, with the last price before it and the prices as of 1, 15 and
    60 seconds after it.
    """
    return prices.compute_markouts(read_table(spark, data_dir, "trades"))


def bad_tick_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated price outliers that would distort candles.

    Returns one row per trade that deviates by more than 3% from the median of its neighbours. The
    median uses up to five trades on either side within 30 minutes and needs at least three in total.
    """
    return prices.find_bad_ticks(read_table(spark, data_dir, "trades"))


def tick_rule_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order flow with the tick rule, since the feed does not report trade side.

    An uptick is a buy, a downtick is a sell, and an unchanged price keeps the previous side. Returns
    one row per symbol and hour, with trade count and volume by side.
    """
    return prices.compute_order_flow(read_table(spark, data_dir, "trades"))

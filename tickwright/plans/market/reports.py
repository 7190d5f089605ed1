"""Reports for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import reports
from tickwright.sources.tables import read_table


def ticker_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a market overview as of the latest load.

    Returns one row per instrument, including those without trades, with its last price and its
    24-hour change, high, low and trade count.
    """
    return reports.build_price_board(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top gainers and losers by price change from first to last trade.

    Returns the top five ranks per UTC day, asset class and direction.
    """
    return reports.find_top_movers(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's largest trades of the day by notional (price times volume).

    Returns the top ten ranks per symbol and UTC day, with each trade's share of that day's
    turnover.
    """
    return reports.find_top_trades(read_table(spark, data_dir, "trades"))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover by quote asset, day, venue and symbol for drill-down reporting.

    Returns one row per node in that hierarchy, with its depth and its share of the parent's total.
    Turnover is never summed across quote assets.
    """
    return reports.build_turnover_rollup(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly activity heatmap per venue for capacity and maintenance planning.

    Returns all 168 hours of the week per venue, in its instruments' local time zones, with trade
    count, symbol count and share of the venue's total.
    """
    return reports.build_weekly_heatmap(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's traded volume by price level.

    Each UTC day's price range is split into 20 equal-width bins. Returns one row per non-empty bin,
    with its share of the day's volume.
    """
    return reports.compute_volume_by_price(read_table(spark, data_dir, "trades"))

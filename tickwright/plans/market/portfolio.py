"""Jobs for strategy backtesting, benchmark indices and risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import portfolio
from tickwright.sources.tables import read_table


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a long-only breakout strategy on each symbol.

    The strategy buys after a minute close above the previous 20 closes and sells after one below
    the previous 10. Returns one row per entry, with its exit if any, its growth net of 0.1%
    transaction costs and the cumulative equity.
    """
    return portfolio.backtest_breakout_strategy(read_table(spark, data_dir, "trades"))


def asset_class_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a turnover-weighted benchmark index per asset class for the dashboard.

    Returns one row per class and hour with trades, with the index level and constituent count. The
    index starts at 100 and is rebalanced daily using the previous trading day's turnover.
    """
    return portfolio.compute_turnover_weighted_index(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate and backtest each symbol's five-minute historical value at risk (VaR).

    Returns one row per symbol and day, with the 95% VaR and expected shortfall estimated from
    earlier days, and the number of that day's intervals whose loss exceeded the VaR.
    """
    return portfolio.compute_daily_value_at_risk(read_table(spark, data_dir, "trades"))

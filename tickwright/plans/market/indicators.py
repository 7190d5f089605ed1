"""Jobs that compute technical indicators and risk metrics."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import indicators
from tickwright.sources.tables import read_table


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility.

    Returns one row per symbol and UTC day, with the square root of the sum of squared five-minute
    log returns, and the largest single move.
    """
    return indicators.compute_daily_volatility(read_table(spark, data_dir, "trades"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown from its minute closes.

    Returns one row per symbol, with the drawdown and the times of the peak, the trough and the
    recovery, if any.
    """
    return indicators.compute_max_drawdowns(read_table(spark, data_dir, "trades"))


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands for each symbol.

    Returns one row per minute close, starting at a symbol's 20th, with the 20-bar moving average
    and bands two standard deviations above and below it.
    """
    return indicators.compute_bollinger_bands(read_table(spark, data_dir, "trades"))


def macd_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD trend indicator for each symbol.

    Returns one row per minute close, with the 12-bar and 26-bar exponential moving averages, their
    difference (the MACD line) and the 9-bar signal line.
    """
    return indicators.compute_macd(read_table(spark, data_dir, "trades"))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's relative strength index (RSI), from 0 to 100.

    Returns one row per minute close, starting at a symbol's 15th, with smoothed gains as a
    percentage of smoothed absolute changes, or 50 if the price did not change.
    """
    return indicators.compute_rsi(read_table(spark, data_dir, "trades"))

"""Jobs that build candles and resampled price series."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import candles
from tickwright.operators.volume_bars import build_volume_bars
from tickwright.sources.tables import read_table


def multi_resolution_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart candles at five-minute, hourly and daily resolutions.

    Returns one row per symbol, resolution and interval with trades, including its VWAP.
    """
    return candles.build_multi_resolution_candles(read_table(spark, data_dir, "trades"))


def gap_filled_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's prices to a regular one-minute series for charts and models.

    Minutes without trades are forward-filled with the last close and its age, for at most 15
    minutes and never beyond the symbol's last trade.
    """
    return candles.forward_fill_closes(read_table(spark, data_dir, "trades"))


def session_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily candles following exchange conventions.

    Returns one row per symbol and local date. Only trades within the local session are included,
    and condition codes may exclude a trade from the price or volume aggregates.
    """
    return candles.build_session_candles(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
        read_table(spark, data_dir, "condition_codes"),
    )


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's trades into bars by volume rather than time.

    A bar closes on the trade that brings its volume to 20 times the symbol's median volume. Returns
    one row per symbol and bar number.
    """
    return build_volume_bars(read_table(spark, data_dir, "trades"))

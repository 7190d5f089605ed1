"""Jobs for cross-venue price comparison and currency conversion."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import currencies
from tickwright.sources.tables import read_table


def cross_venue_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the venues with the lowest and highest price for each asset pair.

    Returns one row per pair and minute with trades on at least two venues, with the spread between
    their closes in basis points.
    """
    return currencies.compute_venue_spreads(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def triangular_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triangular arbitrage gaps within a venue by comparing A/B times B/C with A/C.

    Returns one row per triangle and five-minute interval in which all three pairs traded. A ratio
    of 1 means the rates are consistent.
    """
    return currencies.compute_triangular_arbitrage_gaps(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def notional_in_reporting_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each trade's notional from its quote currency to the reporting currency.

    Returns one row per distinct trade, converted at the latest direct rate in the 24 hours up to
    the trade. The value is null if there is no such rate.
    """
    return currencies.convert_notionals(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )


def currency_conversion_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest conversion route from each asset to the reporting currency.

    Returns one row per day and asset, with the number of hops, the first hop and the value implied
    by the day's last prices. These are null for an asset without a route.
    """
    return currencies.find_conversion_routes(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )

"""Jobs for sketch-based estimation and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import sketches
from tickwright.sources.tables import read_table
from tickwright.storage.batch_table import write_and_read_back
from tickwright.storage.location import create_workspace


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of trade notional (price times volume) in a single pass.

    Returns one row per symbol, with the 50th, 90th and 99th percentiles.
    """
    return sketches.estimate_notional_quantiles(read_table(spark, data_dir, "trades"))


def approx_distinct_summary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of symbols and summary groups for sizing state and tables.

    Returns one row per load date, plus an overall row with a null date. All estimates come from
    small stored sketches, so the overall count does not rescan the trades.
    """
    daily_digests = sketches.build_daily_digests(read_table(spark, data_dir, "trades"))
    return sketches.estimate_distinct_counts(
        write_and_read_back(daily_digests, create_workspace(spark, "digests"))
    )


def approx_frequent_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent trade sizes, which can indicate standard lots or algorithmic trading.

    Returns (symbol, volume) pairs with estimated counts. Every pair that makes up at least 0.1% of
    all trades is included, and none below 0.05%.
    """
    return sketches.find_frequent_sizes(read_table(spark, data_dir, "trades"))


def stratified_trade_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of the detail table, stratified so that rare symbols appear.

    Returns up to 20 trades per symbol and UTC day, each weighted by the number of trades it
    represents.
    """
    return sketches.stratified_sample(read_table(spark, data_dir, "trades"))

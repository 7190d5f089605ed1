"""Clusters symbols by trading behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, avg, col, count, count_if, lit, log

from tickwright.functions.clock import is_weekend
from tickwright.models.scaling import with_standardized_features
from tickwright.operators.selection import filter_valid_price_and_volume
from tickwright.session import cached
from tickwright.storage.location import materialize

FEATURES = ("log_trades", "mean_log_volume", "weekend_share", "conditioned_share")


def compute_trading_features(trades: DataFrame, min_trades: int = 10) -> DataFrame:
    """Compute each symbol's log trade count, mean log volume, and weekend and condition-code shares."""
    trade_count = count("*")
    return (
        filter_valid_price_and_volume(trades)
        .groupBy("symbol")
        .agg(
            trade_count.alias("rows"),
            log(trade_count).alias("log_trades"),
            avg(log("volume")).alias("mean_log_volume"),
            (count_if(is_weekend("trade_timestamp")) / trade_count).alias(
                "weekend_share"
            ),
            (count_if(array_size("trade_conditions") > 0) / trade_count).alias(
                "conditioned_share"
            ),
        )
        .filter(col("rows") >= min_trades)
        .drop("rows")
    )


def cluster_symbols(
    features_df: DataFrame, num_clusters: int = 5, num_runs: int = 2
) -> DataFrame:
    """Add ``cluster_no`` from the lowest-cost of ``num_runs`` k-means fits on standardized features."""
    scaled_df = materialize(with_standardized_features(features_df, FEATURES))
    if scaled_df.isEmpty():
        return features_df.withColumn("cluster_no", lit(0))
    kmeans = KMeans(
        k=num_clusters,
        predictionCol="cluster_no",
        initSteps=num_clusters,
        maxIter=300,
        tol=1e-9,
    )
    with cached(scaled_df):
        models = [kmeans.setSeed(seed).fit(scaled_df) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).drop("features")

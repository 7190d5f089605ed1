"""Jobs that measure co-movement between symbols using hourly returns."""

from pyspark.sql import DataFrame, SparkSession

from tickwright.models.factors import compute_principal_factors
from tickwright.operators import correlation
from tickwright.sources.tables import read_table


def _load_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.compute_hourly_returns(read_table(spark, data_dir, "trades"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly log returns for hedging and diversification.

    Returns one row per symbol pair with at least 8 overlapping hours, using only those hours.
    """
    return correlation.compute_correlations(_load_hourly_returns(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by return correlation to identify shared risk.

    Two symbols are connected if their correlation is at least 0.7 over 12 or more overlapping hours.
    Returns one row per symbol, with the size and minimum symbol of its connected component.
    """
    return correlation.cluster_by_correlation(_load_hourly_returns(spark, data_dir))


def asset_class_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta to its asset class.

    The symbol's hourly return is regressed on the mean return of the other symbols in its class.
    Returns one row per symbol with at least 8 hourly observations.
    """
    instruments = read_table(spark, data_dir, "instruments")
    return correlation.compute_peer_betas(
        _load_hourly_returns(spark, data_dir), instruments
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three principal components of hourly returns.

    Returns one row per factor and symbol, with the symbol's loading and the factor's explained
    variance ratio. A factor's sign is arbitrary.
    """
    return compute_principal_factors(_load_hourly_returns(spark, data_dir))

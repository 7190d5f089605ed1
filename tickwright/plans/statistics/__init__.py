"""Jobs for approximate statistics, sampling, correlation analysis and model fitting."""

from tickwright.plans.statistics.comovement import (
    asset_class_beta,
    correlation_clusters,
    return_correlation,
    return_factors,
)
from tickwright.plans.statistics.estimates import (
    approx_distinct_summary_keys,
    approx_frequent_trade_sizes,
    approx_notional_quantiles,
    stratified_trade_sample,
)
from tickwright.plans.statistics.models import (
    activity_forecast,
    garch_volatility_fit,
    market_regimes,
    next_move_direction,
    symbol_behaviour_clusters,
    trade_anomaly_scores,
)

__all__ = [
    "activity_forecast",
    "approx_distinct_summary_keys",
    "approx_frequent_trade_sizes",
    "approx_notional_quantiles",
    "asset_class_beta",
    "correlation_clusters",
    "garch_volatility_fit",
    "market_regimes",
    "next_move_direction",
    "return_correlation",
    "return_factors",
    "stratified_trade_sample",
    "symbol_behaviour_clusters",
    "trade_anomaly_scores",
]

"""Classify each asset class's hours as calm or turbulent from returns and trading activity.

Intraday seasonality is removed first so that the market open is not flagged as turbulent. The
residuals are fitted with a hidden Markov model with two persistent states. Each asset class is
fitted in a single task, since it has at most one row per hour.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    lag,
    lit,
    log,
    log1p,
    nullifzero,
    percentile_approx,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from tickwright.functions.clock import (
    HOUR,
    MINUTE,
    floor_time,
    interval_index,
    interval_start,
    to_micros,
    micros_between,
)
from tickwright.functions.trade import has_plausible_time
from tickwright.operators.candles import compute_closes
from tickwright.operators.scan import Batches, scan_groups, with_columns
from tickwright.schemas import DOUBLE, build_schema
from tickwright.storage.location import materialize

BAR = 5 * MINUTE
# Pseudo-observations of a median move added to each hour, so sparse hours do not look extreme.
PRIOR_MOVES = 5
# Pseudo-count, in days, that shrinks each hour-of-day baseline toward the overall median.
PRIOR_DAYS = 1
# Turbulence is by definition the minority regime, with an expected duration of several hours.
MAX_TURBULENT_SHARE, STORM_HOURS = 0.25, 6
MAX_STEPS, TOLERANCE = 200, 1e-4


def compute_hourly_conditions(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute ``trade_count`` and ``relative_volatility`` per asset class and hour with trades.

    Each absolute five-minute return is scaled for elapsed time and divided by its symbol's median,
    so symbols with different volatilities can be pooled. Moves are averaged as log(1 + move) to
    limit the effect of a single bad tick. Trades with implausible timestamps are excluded.
    """
    symbol_window = Window.partitionBy("symbol")
    ordered_window = symbol_window.orderBy("start")
    elapsed_bars = micros_between(
        lag("start").over(ordered_window), "start"
    ) / to_micros(BAR)
    log_close = log("close_price")
    abs_return = F.abs(log_close - lag(log_close).over(ordered_window)) / sqrt(
        elapsed_bars
    )
    median_abs_return = percentile_approx(nullifzero("move"), 0.5).over(symbol_window)
    smoothed_sum = zeroifnull(F.sum("size")) + PRIOR_MOVES * log1p(lit(1))
    volatility = expm1(smoothed_sum / (count("size") + PRIOR_MOVES))
    return (
        compute_closes(
            trades.filter(has_plausible_time()), BAR, "start", rows=count("*")
        )
        .withColumn("move", abs_return)
        .withColumn("size", log1p(col("move") / median_abs_return))
        .join(instruments.select("symbol", "asset_class"), "symbol")
        .groupBy("asset_class", floor_time("start", HOUR).alias("hour_start"))
        .agg(
            F.sum("rows").alias("trade_count"), volatility.alias("relative_volatility")
        )
    )


def label_regimes(conditions: DataFrame) -> DataFrame:
    """Add ``turbulent_probability`` and a ``regime`` label of 'calm' or 'turbulent'.

    Hours in which an asset class did not trade are added as 'closed', with a null probability.
    """

    def score_asset_class(batches: Batches) -> Batches:
        batch = pa.concat_batches(list(batches))
        log_features = np.log(
            np.column_stack([batch["relative_volatility"], batch["trade_count"]])
        )
        probability = estimate_turbulence_probability(
            batch["hour_no"].to_numpy(), log_features
        )
        yield with_columns(batch, turbulent_probability=probability)

    conditions = materialize(
        conditions.withColumn("hour_no", interval_index("hour_start", HOUR))
    )
    schema = build_schema(conditions.schema, turbulent_probability=DOUBLE)
    scored_hours = scan_groups(
        conditions, ["asset_class"], ["hour_no"], score_asset_class, schema
    ).drop("hour_no")
    probability = col("turbulent_probability")
    regime = when(probability > 0.5, "turbulent").when(probability <= 0.5, "calm")
    return (
        _build_hourly_grid(conditions)
        .join(scored_hours, ["asset_class", "hour_start"], "left")
        .fillna(0, ["trade_count"])
        .withColumn("regime", regime.otherwise("closed"))
    )


def estimate_turbulence_probability(
    hours: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Estimate the probability that each hour is turbulent. Volatility must be the first feature.

    Expectation-maximization is initialized by labeling the most volatile hours as turbulent. The
    states have tied variances. A feature contributes only if its mean is higher under turbulence.
    """
    features = _remove_hourly_seasonality(hours % 24, features)
    volatility = features[:, 0]
    posterior = (
        volatility > np.quantile(volatility, 1 - MAX_TURBULENT_SHARE) + 1e-9
    ).astype(float)
    if not posterior.any():
        return posterior
    penalty = 0.0
    for _ in range(MAX_STEPS):
        weights = np.stack([1 - posterior, posterior])
        means = weights @ features / weights.sum(axis=1, keepdims=True)
        variance = np.einsum(
            "sh,shf->f", weights, (features - means[:, None]) ** 2
        ) / len(hours)
        coefficients = np.maximum(means[1] - means[0], 0) / (variance + 1e-4)
        log_likelihood_ratios = (features - means.mean(axis=0)) @ coefficients - penalty
        previous_posterior = posterior
        posterior = _forward_backward(hours, log_likelihood_ratios)
        penalty = max(penalty + 2 * np.log(posterior.mean() / MAX_TURBULENT_SHARE), 0.0)
        if np.abs(posterior - previous_posterior).max() < TOLERANCE:
            break
    return posterior


def _remove_hourly_seasonality(
    hour_of_day: np.ndarray, features: np.ndarray
) -> np.ndarray:
    features = features - np.median(features, axis=0)
    for hour in np.unique(hour_of_day):
        mask = hour_of_day == hour
        features[mask] -= np.median(features[mask], axis=0) / (
            1 + PRIOR_DAYS / mask.sum()
        )
    return features


def _forward_backward(
    hours: np.ndarray, log_likelihood_ratios: np.ndarray
) -> np.ndarray:
    """Compute each hour's posterior turbulence probability with the forward-backward algorithm.

    A two-state Markov chain is time-reversible, so the same filter is used for both passes.
    """
    prior = MAX_TURBULENT_SHARE
    prior_log_odds = np.log(prior / (1 - prior))
    decay_factors = (1 - 1 / (STORM_HOURS * (1 - prior))) ** np.diff(hours)

    def predict_log_odds(
        log_likelihood_ratios: np.ndarray, decay_factors: np.ndarray
    ) -> np.ndarray:
        log_odds = [prior_log_odds]
        for log_ratio, decay in zip(
            log_likelihood_ratios.tolist(), decay_factors.tolist()
        ):
            probability = prior + decay * (
                (1 + math.tanh((log_odds[-1] + log_ratio) / 2)) / 2 - prior
            )
            log_odds.append(math.log(probability / (1 - probability)))
        return np.array(log_odds)

    log_odds = (
        predict_log_odds(log_likelihood_ratios, decay_factors)
        + predict_log_odds(log_likelihood_ratios[::-1], decay_factors[::-1])[::-1]
    )
    return (1 + np.tanh((log_odds + log_likelihood_ratios - prior_log_odds) / 2)) / 2


def _build_hourly_grid(conditions: DataFrame) -> DataFrame:
    """Return one row per asset class and hour, from the first to the last hour any class traded."""
    hours = conditions.select(sequence(F.min("hour_no"), F.max("hour_no"))).scalar()
    return (
        conditions.select("asset_class")
        .distinct()
        .withColumn("hours", hours)
        .withColumn("hour_no", explode("hours"))
        .select("asset_class", interval_start(col("hour_no"), HOUR).alias("hour_start"))
    )

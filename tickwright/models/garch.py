"""GARCH(1,1) volatility models of five-minute returns, one per symbol.

Each symbol is fitted in a single task. A symbol has at most 105,120 returns per year, regardless
of its trade count.
"""

from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from tickwright.functions.clock import MINUTE
from tickwright.operators.candles import compute_closes
from tickwright.operators.scan import Batches, scan_groups, with_columns
from tickwright.schemas import DOUBLE, LONG, STRING, build_schema

GARCH_FIT_SCHEMA = build_schema(
    symbol=STRING,
    return_count=LONG,
    mean_square=DOUBLE,
    omega=DOUBLE,
    alpha=DOUBLE,
    beta=DOUBLE,
    log_likelihood=DOUBLE,
    next_variance=DOUBLE,
)

# Each row holds omega (in units of the mean squared return), alpha and beta.
_CONSTANT_VARIANCE = np.array([[1.0, 0.0, 0.0]])
_INITIAL_PARAMS = np.array(
    [[0.05, 0.05, 0.9], [0.2, 0.2, 0.6], [0.6, 0.3, 0.1], [0.01, 0.01, 0.98]]
)
_SEARCH_DIRECTIONS = np.array(list(product((0, -1, 1), repeat=3)))
_MIN_STEP_SIZE = 0.02
_MIN_GAIN = 1e-4
_PARAM_BOUND = 14.0


def fit_volatility(trades: DataFrame, min_returns: int = 30) -> DataFrame:
    """Fit each symbol's parameters by maximum likelihood and forecast its next return's variance."""

    def fit_symbol(batches: Batches) -> Batches:
        symbol_batches = list(batches)
        prices = np.concatenate([batch["close_price"] for batch in symbol_batches])
        returns = np.log(prices[1:] / prices[:-1])
        if len(returns) >= min_returns and returns.any():
            fit_columns = {
                name: np.array([value]) for name, value in fit_garch(returns).items()
            }
            yield with_columns(symbol_batches[0][:1].select(["symbol"]), **fit_columns)

    return scan_groups(
        compute_closes(trades, 5 * MINUTE, "start"),
        ["symbol"],
        ["start"],
        fit_symbol,
        GARCH_FIT_SCHEMA,
    )


def fit_garch(returns: np.ndarray) -> dict[str, float]:
    """Fit one return series by pattern search, starting from the best initial parameter set."""
    mean_square = np.mean(returns**2)
    squared_returns = returns**2 / mean_square

    point = _to_unconstrained(
        _INITIAL_PARAMS[np.argmax(_log_likelihoods(squared_returns, _INITIAL_PARAMS))]
    )
    step_size = 1.0
    while step_size >= _MIN_STEP_SIZE:
        trial_points = np.clip(
            point + step_size * _SEARCH_DIRECTIONS, -_PARAM_BOUND, _PARAM_BOUND
        )
        scores = _log_likelihoods(squared_returns, _from_unconstrained(trial_points))
        point = trial_points[np.argmax(scores)]
        if scores.max() - scores[0] < _MIN_GAIN:
            step_size /= 2

    candidate_params = np.vstack([_CONSTANT_VARIANCE, _from_unconstrained(point[None])])
    scores = _log_likelihoods(squared_returns, candidate_params)
    omega, alpha, beta = best_params = candidate_params[np.argmax(scores)]
    return {
        "return_count": len(returns),
        "mean_square": mean_square,
        "omega": omega * mean_square,
        "alpha": alpha,
        "beta": beta,
        "log_likelihood": scores.max() - 0.5 * len(returns) * np.log(mean_square),
        "next_variance": _conditional_variances(squared_returns, best_params[None])[
            0, -1
        ]
        * mean_square,
    }


def _to_unconstrained(params: np.ndarray) -> np.ndarray:
    """Reparameterize as log long-run variance, logit persistence and log(alpha / beta).

    Every point in this space is a valid model, and the likelihood has no narrow ridge there.
    """
    omega, alpha, beta = params
    persistence = alpha + beta
    return np.log(
        [omega / (1 - persistence), persistence / (1 - persistence), alpha / beta]
    )


def _from_unconstrained(points: np.ndarray) -> np.ndarray:
    long_run_variance, persistence_odds, alpha_odds = np.exp(points).T
    persistence = persistence_odds / (1 + persistence_odds)
    beta = persistence / (1 + alpha_odds)
    return np.column_stack(
        [long_run_variance * (1 - persistence), persistence - beta, beta]
    )


def _conditional_variances(
    squared_returns: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Compute each return's conditional variance and a one-step forecast, per parameter set.

    The recurrence is linear, so it is solved by recursive doubling (a prefix scan): each step adds
    the contribution from twice the previous lag.
    """
    omega, alpha, decay = params.T[:, :, None]
    variances = np.hstack([np.ones_like(omega), omega + alpha * squared_returns])
    lag = 1
    while lag <= len(squared_returns):
        variances[:, lag:] += decay * variances[:, :-lag]
        decay, lag = decay * decay, lag * 2
    return variances


def _log_likelihoods(squared_returns: np.ndarray, params: np.ndarray) -> np.ndarray:
    variances = _conditional_variances(squared_returns, params)[:, :-1]
    return -0.5 * np.sum(np.log(variances) + squared_returns / variances, axis=1)

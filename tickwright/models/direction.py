"""Predicts whether a symbol's next price change is upward.

Because of bid-ask bounce, the last price's position relative to recent prices is predictive of the
next change, especially within a burst of trades, when bid and ask have barely moved. The model is
the fraction of upward moves after each such pattern, which takes a single aggregation to fit.
"""

from collections import Counter
from datetime import timedelta
from itertools import combinations
from operator import attrgetter
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from tickwright.functions.clock import DAY, SECOND, to_micros, shift_time
from tickwright.operators.joins import max_subquery, lookup_join
from tickwright.operators.selection import (
    select_trade_columns,
    order_by_trade_time,
    filter_valid_price,
)
from tickwright.storage.batch_table import materialize_with_size_stats

# Number of lagged prices to use. Those within ``BURST_SPAN`` of the last price are in its burst.
LOOKBACK = 8
BURST_SPAN = 15 * SECOND
# Additive smoothing: each pattern gets this many pseudo-observations, half of them upward.
PRIOR_MOVES = 20
FEATURES = ("last_step", "last_change", "last_change_in_burst", "height_in_burst")

Count = TypeVar("Count", float, Column)


def backtest(trades: DataFrame, test_period: timedelta = DAY) -> DataFrame:
    """Fit on moves before the last ``test_period`` and predict ``up_probability`` for later moves.

    The subset of ``FEATURES`` is selected on a validation period just before the test period.
    """
    trade_time = col("trade_timestamp")
    end_time = max_subquery(trades, "ingest_timestamp")
    test_cutoff = shift_time(end_time, -test_period)
    validation_cutoff = shift_time(end_time, -2 * test_period)
    split_flags = {
        "is_test": trade_time > test_cutoff,
        "is_trial": trade_time > validation_cutoff,
    }
    moves = _extract_price_moves(trades).withColumns(split_flags)
    moves = materialize_with_size_stats(
        moves.select("uuid", "symbol", "went_up", *FEATURES, *split_flags)
    )
    counts = moves.filter(~col("is_test")).groupBy(*FEATURES, "is_trial")
    counts = materialize_with_size_stats(
        counts.agg(count_if("went_up").alias("up"), count("*").alias("moves"))
    )
    features = _select_best_features(counts.collect())
    up_probability = _smoothed_up_probability(F.sum("up"), F.sum("moves")).alias(
        "up_probability"
    )
    return (
        lookup_join(
            moves.filter("is_test"),
            counts.groupBy(*features).agg(up_probability),
            features,
            "left",
        )
        .fillna({"up_probability": 0.5})
        .drop(*FEATURES, *split_flags)
    )


def _smoothed_up_probability(up_moves: Count, moves: Count) -> Count:
    return (up_moves + PRIOR_MOVES / 2) / (moves + PRIOR_MOVES)


def _select_best_features(counts: list[Row]) -> tuple[str, ...]:
    """Return the feature subset with the lowest validation error when fitted on earlier moves.

    The features have low cardinality, so ``counts`` has at most 270 rows.
    """

    def compute_validation_error(features: tuple[str, ...]) -> float:
        get_pattern = attrgetter(*features)
        up_moves = Counter()
        moves = Counter()
        error = 0.0
        for row in sorted(counts, key=attrgetter("is_trial")):
            if row.is_trial:
                up_probability = _smoothed_up_probability(
                    up_moves[get_pattern(row)], moves[get_pattern(row)]
                )
                error += (
                    row.up * (1 - up_probability) ** 2
                    + (row.moves - row.up) * up_probability**2
                )
            else:
                up_moves[get_pattern(row)] += row.up
                moves[get_pattern(row)] += row.moves
        return round(error, 6)

    sizes = range(len(FEATURES), 0, -1)
    subsets = (subset for size in sizes for subset in combinations(FEATURES, size))
    return min(subsets, key=compute_validation_error)


def brier_score(predictions: DataFrame) -> DataFrame:
    """Return the test move count and mean squared error. Always predicting 0.5 scores 0.25."""
    error = col("up_probability") - col("went_up").cast("double")
    return predictions.agg(
        count("*").alias("moves"), avg(error * error).alias("brier_score")
    )


def _extract_price_moves(trades: DataFrame) -> DataFrame:
    """Return the trades that change their symbol's price, with features from the preceding prices."""
    series = order_by_trade_time(
        select_trade_columns(filter_valid_price(trades), "price")
    )
    last_price = col("price_1")
    return (
        series.with_rows(
            series.rows.withColumn("micros", unix_micros("trade_timestamp"))
        )
        .nearby(LOOKBACK, _lag_columns)
        .filter(col("price") != last_price)
        .withColumn("went_up", col("price") > last_price)
        .transform(_with_pattern_features)
    )


def _lag_columns(window: WindowSpec) -> dict[str, Column]:
    return {
        f"{name}_{lag}": F.lag(name, lag).over(window)
        for name in ("price", "micros")
        for lag in range(1, LOOKBACK + 1)
    }


def _with_pattern_features(moves: DataFrame) -> DataFrame:
    """Add low-cardinality features encoding whether the last price is above or below earlier ones."""
    signs, burst_signs = {}, []
    for lag in range(2, LOOKBACK + 1):
        last_price = col("price_1")
        earlier_price = col(f"price_{lag}")
        signs[f"side_{lag}"] = when(last_price > earlier_price, 1).when(
            last_price < earlier_price, -1
        )
        in_burst = col("micros_1") - col(f"micros_{lag}") <= to_micros(BURST_SPAN)
        burst_signs.append(when(in_burst, col(f"side_{lag}")))
    burst_sign_sum = sum(map(zeroifnull, burst_signs))
    features = (
        col("side_2"),
        coalesce(*signs),
        coalesce(*burst_signs),
        greatest(lit(-2), least(lit(2), burst_sign_sum)),
    )
    return moves.withColumns(signs).withColumns(dict(zip(FEATURES, features)))

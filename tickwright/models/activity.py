"""Forecasts each symbol's trade count one hour ahead.

The model is a linear regression on the previous hour's count, the symbol's mean, and its seasonal
means (by hour of day and weekday/weekend) for this and the previous hour. All symbols share weights.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tickwright.functions.clock import (
    HOUR,
    floor_time,
    interval_index,
    interval_start,
    is_weekend,
    time_of_day,
)
from tickwright.operators.joins import get_time_range
from tickwright.storage.location import materialize

FEATURES = ("previous_count", "mean_count", "usual_count", "previous_usual_count")


def backtest(trades: DataFrame, test_hours: int = 24) -> DataFrame:
    """Forecast the last ``test_hours`` complete ingest hours with a model fitted on earlier hours.

    Returns the features, ``actual_count`` and ``predicted_count`` of every symbol seen in training.
    """
    features_df = materialize(_build_features(trades, test_hours))
    weights = _fit_least_squares(
        features_df.filter("is_training"), FEATURES, "actual_count"
    )
    forecast = sum(weight * col(name) for name, weight in zip(FEATURES, weights))
    test_df = features_df.filter(~col("is_training"))
    return test_df.withColumn("predicted_count", greatest(forecast, lit(0.0)))


def sum_squared_errors(predictions: DataFrame) -> DataFrame:
    """Return the sum of squared errors for the model and the last-hour and mean baselines."""
    prediction_cols = {
        "model": "predicted_count",
        "last_hour": "previous_count",
        "mean": "mean_count",
    }
    errors = [
        F.sum((col(prediction_col) - col("actual_count")) ** 2).alias(f"{name}_error")
        for name, prediction_col in prediction_cols.items()
    ]
    return predictions.agg(*errors)


def _build_features(trades: DataFrame, test_hours: int) -> DataFrame:
    hour_start = floor_time("ingest_timestamp", HOUR).alias("hour_start")
    actual_count = count("*").alias("actual_count")
    counts = materialize(trades.groupBy("symbol", hour_start).agg(actual_count))
    first_hour, incomplete_hour = get_time_range(counts, "hour_start")
    is_training = col("hour_start") < incomplete_hour - test_hours * HOUR
    hours = sequence(
        interval_index(lit(first_hour), HOUR),
        interval_index(lit(incomplete_hour), HOUR) - 1,
    )
    grid = (
        counts.filter(isnotnull("symbol") & is_training)
        .select("symbol")
        .distinct()
        .select("symbol", explode(hours).alias("hour_no"))
        .select("symbol", interval_start(col("hour_no"), HOUR).alias("hour_start"))
        .join(counts, ["symbol", "hour_start"], "left")
        .fillna({"actual_count": 0})
    )

    training_count = when(is_training, col("actual_count"))
    symbol_window = Window.partitionBy("symbol")
    seasonal_window = Window.partitionBy(
        "symbol", is_weekend("hour_start"), time_of_day("hour_start", HOUR)
    )
    mean = avg(training_count).over(symbol_window)
    # Leave-one-out mean to avoid target leakage: like a test hour, a training hour excludes itself.
    seasonal_mean = try_divide(
        F.sum(training_count).over(seasonal_window) - zeroifnull(training_count),
        count(training_count).over(seasonal_window) - is_training.cast("int"),
    )
    ordered_window = symbol_window.orderBy("hour_start")
    return grid.withColumns(
        {
            "is_training": is_training,
            "mean_count": mean,
            "usual_count": coalesce(seasonal_mean, mean),
        }
    ).withColumns(
        {
            "previous_count": lag("actual_count", default=0).over(ordered_window),
            "previous_usual_count": lag("usual_count", default=0.0).over(
                ordered_window
            ),
        }
    )


def _fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> list[float]:
    """Return regression weights from the (possibly singular) normal equations, in one aggregation."""
    products = [
        col(a).cast("double") * col(b) for a in features for b in (*features, target)
    ]
    sums = df.agg(*(zeroifnull(F.sum(product)) for product in products)).first()
    augmented_matrix = np.reshape(sums, (len(features), -1))
    return np.linalg.lstsq(augmented_matrix[:, :-1], augmented_matrix[:, -1])[
        0
    ].tolist()

"""Models fitted to the stored trades."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickwright.functions.clock import DAY
from tickwright.models import activity, behaviour, direction, garch, regimes
from tickwright.operators.joins import get_time_range
from tickwright.sources.tables import read_table, stream_table
from tickwright.storage.batch_table import write_and_read_back
from tickwright.storage.location import create_workspace
from tickwright.streaming.scoring import AnomalyScorer

log = logging.getLogger(__name__)


def _report_errors(errors: DataFrame, model_name: str) -> None:
    """Write and log a model's single row of test error metrics."""
    stored = write_and_read_back(
        errors, create_workspace(errors.sparkSession, f"{model_name}-errors")
    )
    log.info("test errors of the %s model: %s", model_name, stored.first().asDict())


def activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's trade count one hour ahead, for capacity planning and spike detection.

    Returns one row per symbol for each of the last 24 complete hours, which are held out from
    training. The test error is stored and logged alongside those of two naive baselines.
    """
    predictions = activity.backtest(read_table(spark, data_dir, "trades"))
    _report_errors(activity.sum_squared_errors(predictions), "activity")
    return predictions.select("symbol", "hour_start", "actual_count", "predicted_count")


def next_move_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a symbol's next price change is up.

    Returns the outcome and predicted probability for each price change in the last 24 hours, which
    are held out from training. The Brier score is stored and logged.
    """
    predictions = direction.backtest(read_table(spark, data_dir, "trades"))
    _report_errors(direction.brier_score(predictions), "direction")
    return predictions


def symbol_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by trading behaviour, which the instrument reference data does not capture.

    Returns one row per symbol with at least ten trades: its features (activity, trade size, weekend
    share and use of trade conditions) and its assignment to one of five clusters.
    """
    return behaviour.cluster_symbols(
        behaviour.compute_trading_features(read_table(spark, data_dir, "trades"))
    )


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's volatility over its next five minutes of trading.

    Returns one row per symbol with at least 30 returns: the fitted GARCH(1,1) parameters, their
    likelihood, and the one-step-ahead variance forecast.
    """
    return garch.fit_volatility(read_table(spark, data_dir, "trades"))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming trades by how far they deviate from their symbol's history.

    The model is fitted on all but the last day of ingestion, and that day is scored as a stream.
    Returns one row per trade, including invalid ones, with its surprisal in bits and the top
    contributing feature.
    """
    instruments = read_table(spark, data_dir, "instruments")
    scorer = AnomalyScorer(create_workspace(spark, "anomalies"), instruments)
    trades = read_table(spark, data_dir, "trades")
    _, max_ingest_time = get_time_range(trades, "ingest_timestamp")
    is_history = col("ingest_timestamp") <= max_ingest_time - DAY
    scorer.fit(trades.filter(is_history))
    incoming_trades = stream_table(spark, data_dir, "trades", at_once=True).filter(
        ~is_history
    )
    return scorer.scores(incoming_trades).catch_up()


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify market regimes as calm or turbulent, so that alerts and risk limits can adapt.

    Returns one row per asset class and hour, with its activity, its volatility relative to the
    baseline, and the probability that it is turbulent for that time of day. Hours without trades
    are labelled 'closed'.
    """
    conditions = regimes.compute_hourly_conditions(
        read_table(spark, data_dir, "trades"),
        read_table(spark, data_dir, "instruments"),
    )
    return regimes.label_regimes(conditions)

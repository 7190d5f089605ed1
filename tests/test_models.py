"""Test model output coverage, fit validity, absence of look-ahead bias and holdout accuracy."""

import math
import random
from collections import Counter
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import plain
from tests.support.compare import DAY, HOUR, MINUTE, SECOND, assert_same_rows, to_rows
from tests.support.datasets import FileStreamFeeder, Dataset, write_dataset
from tickwright.functions import clock
from tickwright.models import activity, behaviour, direction, garch
from tickwright.operators.joins import get_time_range
from tickwright.plans import statistics
from tickwright.streaming.scoring import AnomalyScorer


@pytest.fixture(scope="module")
def large(data_root):
    return Dataset(data_root / "sf0.1")


def test_models_meet_accuracy_thresholds_on_large_dataset(spark, large):
    trades = large.frame(spark, "trades")
    errors = activity.sum_squared_errors(activity.backtest(trades)).first()
    assert errors.model_error < min(errors.last_hour_error, errors.mean_error)
    assert direction.brier_score(direction.backtest(trades)).first().brier_score < 0.24
    distances, _ = centroid_distances(
        to_rows(statistics.symbol_behaviour_clusters(spark, large.path))
    )
    assert distances.mean() / len(behaviour.FEATURES) <= 0.45


def test_forecast_covers_last_day_for_every_known_symbol(spark, data):
    counts = Counter(
        (t["symbol"], t["ingest_timestamp"] // HOUR) for t in data.rows("trades")
    )
    end = max((hour for _, hour in counts), default=0)
    known_symbols = {
        symbol for symbol, hour in counts if symbol is not None and hour < end - 24
    }
    expected = [
        {
            "symbol": symbol,
            "hour_start": hour * HOUR,
            "actual_count": counts[symbol, hour],
        }
        for symbol in known_symbols
        for hour in range(end - 24, end)
    ]
    forecasts = to_rows(statistics.activity_forecast(spark, data.path))
    assert all([0 <= row.pop("predicted_count") < math.inf for row in forecasts])
    assert_same_rows(forecasts, expected)


def test_forecast_beats_baselines_without_lookahead_bias(spark, typical):
    trades = typical.frame(spark, "trades")
    backtest_df = activity.backtest(trades)
    errors = activity.sum_squared_errors(backtest_df).first()
    assert errors.model_error < min(errors.last_hour_error, errors.mean_error)

    cutoff = get_time_range(backtest_df, "hour_start")[0] + 12 * clock.HOUR
    perturbed_df = activity.backtest(
        trades.union(trades.filter(col("ingest_timestamp") >= cutoff))
    )
    forecasts_through_cutoff = [
        df.filter(col("hour_start") <= cutoff).select(
            "symbol", "hour_start", "predicted_count"
        )
        for df in (backtest_df, perturbed_df)
    ]
    assert_same_rows(*forecasts_through_cutoff)


def test_direction_is_predicted_for_every_price_move_in_last_day(spark, data):
    cutoff = (
        max((row["ingest_timestamp"] for row in data.rows("trades")), default=0) - DAY
    )
    expected = [
        plain.select_fields(
            trade, "uuid", "symbol", went_up=trade["price"] > previous["price"]
        )
        for trades in plain.trades_by_symbol(data, "price", distinct=True).values()
        for previous, trade in pairwise(trades)
        if trade["price"] != previous["price"] and trade["trade_timestamp"] > cutoff
    ]
    predictions = to_rows(statistics.next_move_direction(spark, data.path))
    assert all([0 <= row.pop("up_probability") <= 1 for row in predictions])
    assert_same_rows(predictions, expected)


def test_direction_model_beats_chance_except_on_random_walk(spark, typical, tmp_path):
    def compute_brier_score(dataset):
        backtest_df = direction.backtest(dataset.frame(spark, "trades"))
        return direction.brier_score(backtest_df).first().brier_score

    assert compute_brier_score(typical) < 0.248
    prices = 1000 + np.cumsum(np.random.default_rng(0).choice((-1.0, 1.0), 6000))
    trades = [make_trade(i * 30 * SECOND, price) for i, price in enumerate(prices)]
    assert (
        compute_brier_score(write_dataset(tmp_path, {"trades": trades}, like=typical))
        > 0.248
    )


def make_trade(timestamp, price, symbol="A", **overrides):
    return {
        "uuid": f"{symbol}-{timestamp}",
        "symbol": symbol,
        "trade_timestamp": timestamp,
        "ingest_timestamp": timestamp,
        "price": price,
        "volume": 100.0,
        **overrides,
    }


def centroid_distances(rows):
    """Return each symbol's standardized squared distances to its assigned and nearest centroids."""
    points = np.array([itemgetter(*behaviour.FEATURES)(row) for row in rows])
    stddevs = np.where(np.ptp(points, axis=0), points.std(axis=0), 1)
    points = (points - points.mean(axis=0)) / stddevs
    _, labels = np.unique([row["cluster_no"] for row in rows], return_inverse=True)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances[np.arange(len(rows)), labels], distances.min(axis=1)


def test_symbols_are_assigned_to_nearest_centroid(spark, data):
    expected = [
        {
            "symbol": symbol,
            "log_trades": math.log(len(trades)),
            "mean_log_volume": np.mean([math.log(t["volume"]) for t in trades]),
            "weekend_share": np.mean(
                [t["trade_timestamp"] // DAY % 7 in (2, 3) for t in trades]
            ),
            "conditioned_share": np.mean([bool(t["trade_conditions"]) for t in trades]),
        }
        for symbol, trades in plain.trades_by_symbol(data, "price", "volume").items()
        if len(trades) >= 10
    ]
    rows = to_rows(statistics.symbol_behaviour_clusters(spark, data.path))
    assert_same_rows(
        [plain.select_fields(row, "symbol", *behaviour.FEATURES) for row in rows],
        expected,
    )
    if rows:
        assigned_distances, nearest_distances = centroid_distances(rows)
        assert {row["cluster_no"] for row in rows} == set(range(5))
        assert np.all(assigned_distances <= nearest_distances + 1e-9)


def test_clusters_explain_most_of_the_variance(spark, typical):
    distances, _ = centroid_distances(
        to_rows(statistics.symbol_behaviour_clusters(spark, typical.path))
    )
    assert distances.mean() / len(behaviour.FEATURES) <= 0.45


def standardized_returns(data):
    columns = {}
    for symbol, bars in plain.closing_prices(data, HOUR).items():
        returns = {
            h: math.log(bars[h] / bars[h - HOUR]) for h in bars if h - HOUR in bars
        }
        values = np.array(list(returns.values()))
        if len(values) >= 8 and np.ptp(values):
            columns[symbol] = dict(
                zip(returns, (values - values.mean()) / values.std())
            )
    hours = sorted({hour for column in columns.values() for hour in column})
    matrix = [[column.get(hour, 0.0) for column in columns.values()] for hour in hours]
    return list(columns), np.reshape(matrix, (len(hours), len(columns)))


def assert_leading_eigenvectors(result, data):
    symbols, z = standardized_returns(data)
    factors = plain.group_by(to_rows(result), itemgetter("factor_no"))
    gram, vectors = z.T @ z, []
    eigenvalues = [
        value for value in np.linalg.eigvalsh(gram)[::-1][:3] if value > 1e-6
    ]
    assert sorted(factors) == list(range(1, len(eigenvalues) + 1))
    for factor_no, value in enumerate(eigenvalues, start=1):
        loadings = {row["symbol"]: row["loading"] for row in factors[factor_no]}
        vector = np.array([loadings.pop(symbol) for symbol in symbols])
        assert not loadings
        assert factors[factor_no][0]["variance_share"] == pytest.approx(
            value / gram.trace(), 1e-4
        )
        assert np.linalg.norm(gram @ vector - value * vector) <= 0.01 * value
        assert vector @ vector == pytest.approx(1)
        assert all(abs(vector @ previous) < 1e-9 for previous in vectors)
        vectors.append(vector)


def test_factors_are_the_leading_eigenvectors(spark, data):
    assert_leading_eigenvectors(statistics.return_factors(spark, data.path), data)


def test_perfectly_correlated_symbols_yield_one_factor(spark, typical, tmp_path):
    trades = [
        make_trade(hour * HOUR, 9.0 + hour % 3, symbol)
        for hour in range(12)
        for symbol in "ABCD"
    ]
    dataset = write_dataset(tmp_path, {"trades": trades}, like=typical)
    assert_leading_eigenvectors(statistics.return_factors(spark, dataset.path), dataset)


def likelihood_and_forecast(returns, omega, alpha, beta):
    variance = np.mean(np.square(returns))
    log_likelihood = 0.0
    for value in returns:
        log_likelihood -= 0.5 * (math.log(variance) + value**2 / variance)
        variance = omega + alpha * value**2 + beta * variance
    return log_likelihood, variance


def test_garch_fits_are_valid_and_no_worse_than_baselines(spark, data):
    result = statistics.garch_volatility_fit(spark, data.path)
    fits = {row["symbol"]: row for row in to_rows(result)}
    for symbol, bars in plain.closing_prices(data, 5 * MINUTE).items():
        returns = [
            math.log(current / previous)
            for previous, current in pairwise(bars.values())
        ]
        if len(returns) < 30 or not any(returns):
            continue
        fit = fits.pop(symbol)
        mean_sq = np.mean(np.square(returns))
        omega = fit["omega"]
        alpha = fit["alpha"]
        beta = fit["beta"]
        assert omega > 0 and alpha >= 0 and beta >= 0 and alpha + beta < 1
        actual = itemgetter(
            "return_count", "mean_square", "log_likelihood", "next_variance"
        )(fit)
        expected = (
            len(returns),
            mean_sq,
            *likelihood_and_forecast(returns, omega, alpha, beta),
        )
        assert actual == pytest.approx(expected, rel=1e-9, abs=0)
        for baseline in (
            (mean_sq, 0, 0),
            (0.05 * mean_sq, 0.05, 0.9),
            (0.2 * mean_sq, 0.2, 0.6),
        ):
            assert (
                fit["log_likelihood"]
                >= likelihood_and_forecast(returns, *baseline)[0] - 1e-6
            )
    assert not fits


def test_garch_fit_recovers_parameters_of_simulated_series():
    variance, returns = 1.0, []
    for shock in np.random.default_rng(0).standard_normal(20_000):
        returns.append(shock * math.sqrt(variance))
        variance = 0.08 + 0.12 * returns[-1] ** 2 + 0.8 * variance
    fit = garch.fit_garch(np.array(returns))
    assert (fit["omega"], fit["alpha"], fit["beta"]) == pytest.approx(
        (0.08, 0.12, 0.8), abs=0.02
    )


LISTED_INSTRUMENTS = [
    {"symbol": symbol, "asset_class": "stock", "venue": "V"} for symbol in "AB"
]


def test_injected_anomalies_score_highest_with_expected_reason(
    spark, typical, tmp_path
):
    trades = [make_trade(i * 2 * MINUTE, 100 + i % 2 / 100) for i in range(2000)]
    trades[1500]["volume"] = 1e6
    trades[1600]["trade_conditions"] = ["9"]
    trades[1999]["price"] = 150.0
    trades[1400]["price"], trades[1401]["price"] = 0.0, math.nan
    anomalies = {1500: "size", 1600: "conditions", 1800: "pace", 1999: "price_step"}
    anomalies |= {1400: "price_step", 1401: "price_step", 1402: "pace"}
    expected = {trades[i]["uuid"]: reason for i, reason in anomalies.items()}
    del trades[1700:1800]
    dataset = write_dataset(
        tmp_path, {"trades": trades, "instruments": LISTED_INSTRUMENTS}, like=typical
    )
    scores = to_rows(statistics.trade_anomaly_scores(spark, dataset.path))
    assert len(scores) == 620
    assert {
        r["uuid"]: r["main_reason"] for r in scores if r["anomaly_score"] > 5
    } == expected


def test_every_trade_in_last_day_has_finite_score(spark, data):
    cutoff = (
        max((row["ingest_timestamp"] for row in data.rows("trades")), default=0) - DAY
    )
    trades = {row["uuid"]: row for row in data.rows("trades")}.values()
    scores = to_rows(statistics.trade_anomaly_scores(spark, data.path))
    assert all(0 <= row["anomaly_score"] < math.inf for row in scores)
    assert sorted(row["uuid"] for row in scores) == sorted(
        trade["uuid"] for trade in trades if trade["ingest_timestamp"] > cutoff
    )


def test_restarted_scorer_matches_single_run(spark, hostile, folder, tmp_path):
    trades = hostile.frame(spark, "trades")
    instruments = hostile.frame(spark, "instruments")
    feeder = FileStreamFeeder(spark, hostile, "trades", tmp_path, ["uuid"])
    before_cutoff = (
        col("ingest_timestamp")
        < get_time_range(trades, "ingest_timestamp")[0] + 9 * clock.HOUR
    )
    for name in ("whole", "parts"):
        AnomalyScorer(folder / name, instruments).fit(trades)
    for predicate in (before_cutoff, ~before_cutoff):
        trades.filter(predicate).write.mode("append").parquet(str(feeder.folder))
        scores = (
            AnomalyScorer(folder / "parts", instruments)
            .scores(feeder.stream())
            .catch_up()
        )
    expected = (
        AnomalyScorer(folder / "whole", instruments).scores(feeder.stream()).catch_up()
    )
    assert_same_rows(scores, expected)


def test_model_errors_are_stored(spark, hostile, side_table):
    predictions = statistics.next_move_direction(spark, hostile.path)
    assert_same_rows(
        side_table("direction-errors-*"), direction.brier_score(predictions)
    )


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_turbulent_regime_is_rarer_and_more_volatile_than_calm(spark, data_root, name):
    labels = to_rows(statistics.market_regimes(spark, str(data_root / name)))
    for hourly_rows in plain.group_by(labels, itemgetter("asset_class")).values():
        calm, turbulent = (
            [
                row["relative_volatility"]
                for row in hourly_rows
                if row["regime"] == regime
            ]
            for regime in ("calm", "turbulent")
        )
        assert 0 < len(turbulent) < len(calm) / 2
        assert np.mean(turbulent) > 1.25 * np.mean(calm)


def test_only_nonseasonal_volatility_is_turbulent_at_constant_trade_rate(
    spark, typical, tmp_path
):
    spike_hours = set(range(100, 112))
    rng = random.Random(0)
    trades = []
    for symbol in "AB":
        price = 100.0
        for minute in range(0, 240 * 60, 5):
            is_volatile = minute // 60 in spike_hours or minute // 60 % 24 in (20, 21)
            price *= math.exp(rng.gauss(0, 3e-3 if is_volatile else 1e-3))
            trades.append(make_trade(minute * MINUTE, price, symbol))
    dataset = write_dataset(
        tmp_path, {"trades": trades, "instruments": LISTED_INSTRUMENTS}, like=typical
    )
    labels = to_rows(statistics.market_regimes(spark, dataset.path))
    assert {
        row["hour_start"] // HOUR for row in labels if row["regime"] == "turbulent"
    } == spike_hours


def test_injected_volatility_spikes_are_labelled_turbulent(spark, typical, tmp_path):
    spike_hours = {*range(20, 30), *range(70, 78)}
    rng = random.Random(0)
    trades = []
    for symbol, base_volatility in (("A", 1e-4), ("B", 1e-2)):
        price = 100.0
        for hour in range(100):
            for minute in range(
                0, 60, 1 if hour in spike_hours else rng.choice((3, 4, 5))
            ):
                price *= math.exp(
                    rng.gauss(0, base_volatility * (3 if hour in spike_hours else 1))
                )
                trades.append(make_trade(hour * HOUR + minute * MINUTE, price, symbol))
    dataset = write_dataset(
        tmp_path, {"trades": trades, "instruments": LISTED_INSTRUMENTS}, like=typical
    )
    labels = to_rows(statistics.market_regimes(spark, dataset.path))
    assert {
        row["hour_start"] // HOUR for row in labels if row["regime"] == "turbulent"
    } == spike_hours


def test_regimes_cover_every_asset_class_and_hour(spark, data):
    asset_classes = {
        row["symbol"]: row["asset_class"] for row in data.rows("instruments")
    }
    counts = Counter(
        (asset_classes[symbol], trade["trade_timestamp"] // HOUR)
        for symbol, trades in plain.trades_by_symbol(data, "price").items()
        for trade in trades
        if symbol in asset_classes
        and -15 * SECOND
        <= trade["ingest_timestamp"] - trade["trade_timestamp"]
        <= 168 * HOUR
    )
    active_hours = [hour for _, hour in counts]
    expected = [
        {
            "asset_class": name,
            "hour_start": hour * HOUR,
            "trade_count": counts[name, hour],
        }
        for name in {name for name, _ in counts}
        for hour in range(min(active_hours), max(active_hours) + 1)
    ]
    labels = to_rows(statistics.market_regimes(spark, data.path))
    columns = ("asset_class", "hour_start", "trade_count")
    assert_same_rows([plain.select_fields(row, *columns) for row in labels], expected)
    assert all(
        0 <= row["turbulent_probability"] <= 1 for row in labels if row["trade_count"]
    )
    assert all(
        (row["regime"] == "closed") == (not row["trade_count"]) for row in labels
    )

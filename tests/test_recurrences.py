"""Test recurrence-based jobs against single-pass Python reference implementations."""

import math
import random
from itertools import pairwise
from operator import itemgetter
from statistics import median_low

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import MINUTE, assert_same_rows
from tests.support.datasets import FileStreamFeeder, write_dataset
from tickwright.functions.trade import ARRIVAL_ORDER
from tickwright.operators import cuts, resets
from tickwright.operators.price_jumps import PRICE_JUMP_RULE
from tickwright.operators.volume_bars import VOLUME_BAR_RULE
from tickwright.plans import live, market
from tickwright.streaming.watchers import price_jump_alerts


def exponential_average(values, span):
    averages = values[:1]
    for value in values[1:]:
        averages.append(averages[-1] + 2 / (span + 1) * (value - averages[-1]))
    return averages


def test_macd(spark, data):
    columns = ("minute_start", "close_price", "ema_12", "ema_26", "macd", "signal_line")
    expected = []
    for symbol, bars in plain.closing_prices(data, MINUTE).items():
        prices = list(bars.values())
        fast, slow = exponential_average(prices, 12), exponential_average(prices, 26)
        macd = [a - b for a, b in zip(fast, slow)]
        for values in zip(bars, prices, fast, slow, macd, exponential_average(macd, 9)):
            expected.append({"symbol": symbol, **dict(zip(columns, values))})
    assert_same_rows(market.macd_signal(spark, data.path), expected)


def test_relative_strength(spark, data):
    def apply_wilder_smoothing(values):
        return exponential_average([sum(values[:14]) / 14, *values[14:]], span=27)

    expected = []
    for symbol, bars in plain.closing_prices(data, MINUTE).items():
        changes = [current - previous for previous, current in pairwise(bars.values())]
        gains = apply_wilder_smoothing([max(change, 0) for change in changes])
        losses = apply_wilder_smoothing([max(-change, 0) for change in changes])
        for (minute, close), gain, loss in zip(list(bars.items())[14:], gains, losses):
            rsi = 100 * gain / (gain + loss) if gain or loss else 50.0
            expected.append(
                dict(symbol=symbol, minute_start=minute, close_price=close, rsi=rsi)
            )
    assert_same_rows(market.relative_strength_index(spark, data.path), expected)


def expected_volume_bars(data):
    expected = []
    for symbol, trades in plain.trades_by_symbol(
        data, "price", "volume", distinct=True
    ).items():
        target_volume = 20 * median_low(trade["volume"] for trade in trades)
        bar, volume, bar_no = [], 0.0, 1
        for trade in trades:
            bar.append(trade)
            volume += trade["volume"]
            if volume >= target_volume or trade is trades[-1]:
                prices = [row["price"] for row in bar]
                expected.append(
                    {
                        "symbol": symbol,
                        "bar_no": bar_no,
                        "first_trade": bar[0]["trade_timestamp"],
                        "last_trade": bar[-1]["trade_timestamp"],
                        "open_price": prices[0],
                        "high_price": max(prices),
                        "low_price": min(prices),
                        "close_price": prices[-1],
                        "volume": volume,
                        "trade_count": len(bar),
                        "is_complete": volume >= target_volume,
                    }
                )
                bar, volume, bar_no = [], 0.0, bar_no + 1
    return expected


def test_volume_bars(spark, data):
    assert_same_rows(market.volume_bars(spark, data.path), expected_volume_bars(data))


def make_simultaneous_trades(prices, volumes):
    return [
        dict(
            uuid=f"{i:05d}",
            symbol="A",
            trade_timestamp=0,
            ingest_timestamp=0,
            price=p,
            volume=v,
        )
        for i, (p, v) in enumerate(zip(prices, volumes))
    ]


@pytest.mark.parametrize("tiny", [0, 1000, 1100, 50_000])
def test_slice_preview_contains_only_first_and_last_bars(tiny):
    volumes = np.append(np.full(tiny, 1e-9), np.ones(200_000))
    search_sizes = []

    def advance_spy(*args):
        search_sizes.append(len(args[1]))
        return VOLUME_BAR_RULE.advance(*args)

    preview = resets.compute_slice_preview(
        VOLUME_BAR_RULE._replace(advance=advance_spy), volumes, limit=20.0
    )
    assert len(preview["place"]) <= tiny + 2 * 20
    assert sum(search_sizes) < 100 * len(volumes)


def test_slice_preview_contains_only_extrema_of_first_price_swing():
    prices = 100 * np.exp(np.random.default_rng(0).normal(0, 1e-4, 200_000).cumsum())
    assert (
        len(resets.compute_slice_preview(PRICE_JUMP_RULE, prices, limit=0.01)["place"])
        < 1000
    )


def test_volume_bars_spanning_entire_slices(spark, as_if_large, typical, tmp_path):
    volumes = [0.1] * 507 + [1e-6] * 800 + [0.1] * 693
    trades = make_simultaneous_trades(map(float, range(1, 2001)), volumes)
    dataset = write_dataset(tmp_path, {"trades": trades}, like=typical)
    assert_same_rows(
        market.volume_bars(spark, dataset.path), expected_volume_bars(dataset)
    )


def expected_price_jumps(data):
    expected = []
    by_symbol = plain.trades_by_symbol(
        data, "price", distinct=True, order=itemgetter(*ARRIVAL_ORDER)
    )
    for first, *rest in by_symbol.values():
        anchor = first["price"]
        max_event_time = first["trade_timestamp"]
        alert_no = 0
        for trade in rest:
            max_event_time = max(max_event_time, trade["trade_timestamp"])
            if (
                trade["trade_timestamp"] == max_event_time
                and abs(trade["price"] / anchor - 1) > 0.01
            ):
                alert_no += 1
                columns = ("uuid", "symbol", "trade_timestamp", "price")
                expected.append(
                    plain.select_fields(
                        trade, *columns, anchor_price=anchor, alert_no=alert_no
                    )
                )
                anchor = trade["price"]
    return expected


def test_price_jumps(spark, data):
    assert_same_rows(
        live.price_jump_alerts_stream(spark, data.path), expected_price_jumps(data)
    )


def test_price_jumps_on_slow_random_walk_across_many_slices(
    spark, as_if_large, typical, tmp_path
):
    rng, prices = random.Random(0), [100.0]
    while len(prices) < 5000:
        prices.append(prices[-1] + rng.choice((-0.125, 0, 0.125)))
    dataset = write_dataset(
        tmp_path, {"trades": make_simultaneous_trades(prices, prices)}, like=typical
    )
    assert_same_rows(
        live.price_jump_alerts_stream(spark, dataset.path),
        expected_price_jumps(dataset),
    )


def test_price_jumps_and_volume_bars_with_varied_volatility_across_many_slices(
    spark, as_if_large, typical, tmp_path, monkeypatch
):
    monkeypatch.setattr(cuts, "SLICES_PER_PARTITION", 40)
    rng, trades = random.Random(0), []
    for symbol in range(20):
        volatility = 0.03 / 1.4**symbol
        drift = rng.choice((-1, 0, 0, 1))
        price = 100.0
        for i in range(600):
            price *= math.exp(rng.gauss(drift * volatility, volatility))
            volume = round(rng.lognormvariate(0, symbol / 5), 1) + 0.1
            (trade,) = make_simultaneous_trades([price], [volume])
            trades.append(trade | {"symbol": str(symbol), "uuid": f"{symbol}-{i:03d}"})
    dataset = write_dataset(tmp_path, {"trades": trades}, like=typical)
    assert_same_rows(
        live.price_jump_alerts_stream(spark, dataset.path),
        expected_price_jumps(dataset),
    )
    assert_same_rows(
        market.volume_bars(spark, dataset.path), expected_volume_bars(dataset)
    )


def test_anchor_prices_persist_across_restarts(spark, hostile, folder, tmp_path):
    feeder = FileStreamFeeder(spark, hostile, "trades", tmp_path, ARRIVAL_ORDER)
    while feeder.deliver():
        alerts = price_jump_alerts(feeder.stream(), folder).catch_up()
    assert_same_rows(alerts, expected_price_jumps(hostile))

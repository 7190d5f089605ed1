"""Test that sketch estimates stay within their documented error bounds."""

import math
from collections import Counter

from tests.support import plain
from tests.support.compare import to_rows
from tickwright.plans import statistics


def test_quantile_rank_error_is_within_half_a_percent(spark, data):
    estimates = to_rows(statistics.approx_notional_quantiles(spark, data.path))
    trades = plain.trades_by_symbol(data, "price", "volume")
    assert sorted(row["symbol"] for row in estimates) == sorted(trades)
    for row in estimates:
        notionals = sorted(
            trade["price"] * trade["volume"] for trade in trades[row["symbol"]]
        )
        n = len(notionals)
        assert row["trade_count"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for percentile in (50, 90, 99):
            min_rank = max(1, math.floor((percentile / 100 - 0.005) * n))
            max_rank = min(n, math.ceil((percentile / 100 + 0.005) * n) + 1)
            assert (
                notionals[min_rank - 1]
                <= row[f"p{percentile}"]
                <= notionals[max_rank - 1]
            )


def test_distinct_counts_are_within_five_percent(spark, data):
    exact_counts = data.sql("""
        SELECT timezone('UTC', ingest_timestamp)::DATE AS ingest_date, count(*) AS trade_count,
               count(DISTINCT symbol) AS symbol_estimate,
               count(DISTINCT (symbol, trade_timestamp)) AS group_estimate
        FROM trades
        WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL
        GROUP BY ROLLUP (ingest_date)
        """)
    expected_by_date = {row["ingest_date"]: row for row in to_rows(exact_counts)}
    estimates = to_rows(statistics.approx_distinct_summary_keys(spark, data.path))
    assert len(estimates) == len(expected_by_date)
    for row in estimates:
        expected = expected_by_date[row["ingest_date"]]
        assert row["trade_count"] == expected["trade_count"]
        for column in ("symbol_estimate", "group_estimate"):
            assert abs(row[column] - expected[column]) <= max(
                2, 0.05 * expected[column]
            )


def test_empty_input_returns_zero_totals_and_no_frequent_sizes(spark, empty):
    assert statistics.approx_distinct_summary_keys(spark, empty.path).collect() == [
        (None, 0, 0, 0)
    ]
    assert statistics.approx_frequent_trade_sizes(spark, empty.path).isEmpty()


def test_frequent_sizes_include_heavy_hitters_and_exclude_rare_pairs(spark, data):
    exact_counts = Counter(
        (row["symbol"], row["volume"])
        for row in data.rows("trades")
        if row["symbol"] is not None and plain.is_positive(row["volume"])
    )
    total = exact_counts.total()
    estimates = to_rows(statistics.approx_frequent_trade_sizes(spark, data.path))
    estimates_by_key = {(row["symbol"], row["volume"]): row for row in estimates}
    assert len(estimates_by_key) == len(estimates)
    assert estimates_by_key.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    }
    for key, row in estimates_by_key.items():
        assert exact_counts[key] >= 0.0005 * total
        assert abs(row["count_estimate"] - exact_counts[key]) <= 0.0005 * total
        assert row["total_rows"] == total

"""Test tiled correlation for symbols that trade over different time ranges."""

from itertools import combinations
from random import Random
from statistics import correlation

from tests.support.compare import assert_same_rows
from tickwright.operators import correlation as tiled


def test_skips_tiles_with_disjoint_time_ranges(spark, as_if_large, monkeypatch):
    rng = Random(0)
    series = {
        f"S{index:02}": {hour: rng.gauss() for hour in range(6 * index, 6 * index + 20)}
        for index in range(40)
    }
    expected = []
    for (symbol_a, x), (symbol_b, y) in combinations(series.items(), 2):
        if len(hours := sorted(x.keys() & y.keys())) >= 8:
            coefficient = correlation(
                [x[hour] for hour in hours], [y[hour] for hour in hours]
            )
            pair = dict(
                symbol_a=symbol_a,
                symbol_b=symbol_b,
                hour_count=len(hours),
                correlation=coefficient,
            )
            expected.append(pair)

    tile_count = spark.sparkContext.accumulator(0)
    original_correlate = tiled._correlate_tile

    def count_and_correlate(*args):
        tile_count.add(1)
        return original_correlate(*args)

    monkeypatch.setattr(tiled, "_correlate_tile", count_and_correlate)
    rows = [
        (symbol, *point)
        for symbol, points in series.items()
        for point in points.items()
    ]
    returns_df = spark.createDataFrame(
        rows, "symbol string, hour_no long, log_return double"
    )
    assert_same_rows(
        tiled.compute_correlations(returns_df, symbols_per_tile=4), expected
    )
    # Ten symbol blocks give 55 tiles, but each block overlaps in time only with itself and the next.
    assert tile_count.value == 19

"""Pairwise correlations, clusters and peer betas from hourly returns."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    log,
    spark_partition_id,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tickwright.functions.clock import HOUR, interval_index
from tickwright.operators.candles import compute_closes
from tickwright.operators.graph import connected_components
from tickwright.operators.joins import lookup_join
from tickwright.schemas import DOUBLE, LONG, STRING, build_schema
from tickwright.session import get_shuffle_partitions
from tickwright.storage.location import materialize

# Bands of symbols are as large as a task can hold, since each is replicated once per other band.
MAX_BAND_SYMBOLS = 1024
MAX_BAND_VALUES = 4_000_000

_PAIR_SCHEMA = build_schema(
    one=STRING, other=STRING, hour_count=LONG, correlation=DOUBLE
)


def compute_hourly_returns(trades: DataFrame) -> DataFrame:
    """Compute ``log_return`` per symbol and ``hour_no`` from closes in consecutive hours."""
    ordered_window = Window.partitionBy("symbol").orderBy("hour_no")
    is_consecutive = lag("hour_no").over(ordered_window) == col("hour_no") - 1
    log_return = log(col("close_price") / lag("close_price").over(ordered_window))
    return (
        compute_closes(trades, HOUR, "hour_start")
        .withColumn("hour_no", interval_index("hour_start", HOUR))
        .select(
            "symbol", "hour_no", when(is_consecutive, log_return).alias("log_return")
        )
        .where(isnotnull("log_return"))
    )


def build_return_series(returns: DataFrame) -> DataFrame:
    """Collect a ``returns`` array per symbol, with at most one element per hour of history."""
    points = collect_list(struct("hour_no", "log_return"))
    return returns.groupBy("symbol").agg(points.alias("returns"))


def build_return_matrix(
    series: pa.ListArray, hours: np.ndarray, missing: float
) -> np.ndarray:
    """Pivot return series into a series-by-hour matrix. ``hours`` must be sorted."""
    points = series.flatten()
    row_indices = np.repeat(np.arange(len(series)), series.value_lengths())
    matrix = np.full((len(series), len(hours)), missing)
    matrix[row_indices, np.searchsorted(hours, points.field("hour_no"))] = points.field(
        "log_return"
    )
    return matrix


def compute_correlations(
    returns: DataFrame,
    min_hours: int = 8,
    at_least: float | None = None,
    symbols_per_tile: int = MAX_BAND_SYMBOLS,
) -> DataFrame:
    """Compute each symbol pair's Pearson correlation over the hours in which both have a return.

    The matrix is computed in square tiles, each by a few matrix products in one task, which avoids
    a pairwise self-join. If ``at_least`` is set, pairs below it are filtered out within the tile.
    Symbols are range-partitioned into bands by their first hour, and a tile receives only those
    returns of each band that fall within the other band's time range.
    """
    series = materialize(
        build_return_series(returns).where(array_size("returns") >= min_hours)
    )
    num_symbols, max_hours = series.select(
        count("*"), F.max(array_size("returns"))
    ).first()
    num_bands = math.ceil(
        max(
            1,
            num_symbols / symbols_per_tile,
            num_symbols * (max_hours or 0) / MAX_BAND_VALUES,
        )
    )
    tile_keys = {
        "row": least("band", "other_band"),
        "column": greatest("band", "other_band"),
    }
    pairs = (
        _replicate_to_bands(series, num_bands)
        .where(array_size("returns") >= min_hours)
        .withColumns(tile_keys)
        .repartition(get_shuffle_partitions(returns.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _correlate_tile(tile, min_hours, at_least), _PAIR_SCHEMA
        )
    )
    return pairs.select(
        least("one", "other").alias("symbol_a"),
        greatest("one", "other").alias("symbol_b"),
        "hour_count",
        "correlation",
    )


def _replicate_to_bands(series: DataFrame, num_bands: int) -> DataFrame:
    """Assign each series a ``band``, then replicate and trim it to each ``other_band``'s range."""
    first_hour = array_min("returns.hour_no")
    last_hour = array_max("returns.hour_no")
    partitioned = series.repartitionByRange(num_bands, first_hour, "symbol")
    # Materialize so that a retry cannot produce different range boundaries.
    banded = materialize(partitioned.withColumn("band", spark_partition_id()))
    band_ranges = banded.groupBy(col("band").alias("other_band"))
    band_ranges = band_ranges.agg(
        F.min(first_hour).alias("first"), F.max(last_hour).alias("last")
    )
    replicated = banded.withColumn(
        "spans", band_ranges.select(collect_list(struct("*"))).scalar()
    )
    returns_in_range = F.filter(
        "returns", lambda point: point.hour_no.between(col("first"), col("last"))
    )
    replicated = replicated.select("symbol", "band", "returns", inline("spans"))
    return replicated.select(
        "symbol", "band", "other_band", returns_in_range.alias("returns")
    )


def _correlate_tile(tile: pa.Table, min_hours: int, at_least: float | None) -> pa.Table:
    series = tile["returns"].combine_chunks()
    matrix = build_return_matrix(
        series, np.unique(series.flatten().field("hour_no")), missing=np.nan
    )
    left_indices, right_indices = (
        np.flatnonzero(pc.equal(tile["band"], tile[axis])) for axis in ("row", "column")
    )
    overlap_counts, correlation = _pearson_matrix(
        matrix[left_indices], matrix[right_indices], min_hours
    )
    pair_mask = overlap_counts >= min_hours
    if tile["row"][0] == tile["column"][0]:
        pair_mask = np.triu(pair_mask, k=1)
    if at_least is not None:
        pair_mask &= correlation >= at_least
    i, j = np.nonzero(pair_mask)
    columns = [
        tile["symbol"].take(left_indices[i]),
        tile["symbol"].take(right_indices[j]),
        overlap_counts[pair_mask].astype(np.int64),
        pa.array(correlation[pair_mask], from_pandas=True),
    ]
    return pa.table(columns, names=_PAIR_SCHEMA.names)


def _pearson_matrix(
    x: np.ndarray, y: np.ndarray, min_overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise-complete observation counts and correlations between the rows of x and y.

    NaN marks missing values in the input and undefined correlations in the output.
    """
    has_x = (~np.isnan(x)).astype(float)
    has_y = (~np.isnan(y)).astype(float)
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    overlap_counts = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(all="ignore"):
        sum_sq_dev_x = sum_sq_x - sum_x**2 / overlap_counts
        sum_sq_dev_y = sum_sq_y - sum_y**2 / overlap_counts
        correlation = (x @ y.T - sum_x * sum_y / overlap_counts) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )

    # Near-constant series suffer catastrophic cancellation, so recompute them from centered values.
    is_unstable = (sum_sq_dev_x <= 1e-4 * sum_sq_x) | (sum_sq_dev_y <= 1e-4 * sum_sq_y)
    is_unstable &= (overlap_counts >= min_overlap) & (sum_sq_x > 0) & (sum_sq_y > 0)
    for i, j in zip(*np.nonzero(is_unstable)):
        overlap_mask = has_x[i] * has_y[j] > 0
        a, b = x[i, overlap_mask], y[j, overlap_mask]
        correlation[i, j] = (
            np.corrcoef(a, b)[0, 1] if np.ptp(a) and np.ptp(b) else np.nan
        )
    return overlap_counts, np.clip(correlation, -1, 1)


def cluster_by_correlation(
    returns: DataFrame, min_hours: int = 12, at_least: float = 0.7
) -> DataFrame:
    """Cluster symbols by the connected components of the thresholded correlation graph."""
    returns = materialize(returns)
    edge_columns = ("symbol_a", "symbol_b")
    edges = materialize(
        compute_correlations(returns, min_hours, at_least).select(*edge_columns)
    )
    degrees = (
        edges.select(explode(array(*edge_columns)).alias("symbol"))
        .groupBy("symbol")
        .agg(count("*").alias("link_count"))
    )
    components = connected_components(edges, *edge_columns).withColumnRenamed(
        "node", "symbol"
    )
    cluster_sizes = components.groupBy("component").agg(
        count("*").alias("cluster_size")
    )
    return (
        returns.select("symbol")
        .distinct()
        .join(lookup_join(components, cluster_sizes, ["component"]), "symbol", "left")
        .join(degrees, "symbol", "left")
        .select(
            "symbol",
            coalesce("component", "symbol").alias("cluster_symbol"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
            zeroifnull("link_count").alias("link_count"),
        )
    )


def compute_peer_betas(
    returns: DataFrame, instruments: DataFrame, min_hours: int = 8
) -> DataFrame:
    """Regress each symbol's return on the mean return of the other symbols in its asset class.

    The leave-one-out mean subtracts the symbol's own return from the class total. It uses decimal
    arithmetic so that floating-point error cannot give constant peer returns a spurious variance.
    """
    group_keys = ["asset_class", "hour_no"]
    symbol_return = col("log_return")
    peer_return = col("peer_return")
    decimal_return = symbol_return.try_cast("decimal(28, 24)")
    returns_with_class = returns.join(
        instruments.select("symbol", "asset_class"), "symbol"
    )
    class_totals = returns_with_class.groupBy(*group_keys).agg(
        F.sum(decimal_return).alias("total"), (count("*") - 1).alias("peers")
    )
    peers_have_variance = F.max(peer_return) > F.min(peer_return)
    symbol_has_variance = F.max(symbol_return) > F.min(symbol_return)
    covariance = covar_pop(symbol_return, peer_return)
    beta = when(
        symbol_has_variance, try_divide(covariance, var_pop(peer_return))
    ).otherwise(0.0)
    correlation = try_divide(
        covariance, stddev_pop(symbol_return) * stddev_pop(peer_return)
    )
    return (
        lookup_join(
            returns_with_class, class_totals.where(col("peers") > 0), group_keys
        )
        .withColumn(
            "peer_return",
            ((col("total") - decimal_return) / col("peers")).cast("double"),
        )
        .groupBy("symbol", "asset_class")
        .agg(
            count("*").alias("hour_count"),
            when(peers_have_variance, beta).alias("beta"),
            when(peers_have_variance & symbol_has_variance, correlation).alias(
                "correlation"
            ),
        )
        .where(col("hour_count") >= min_hours)
    )

"""Volume bars: candles of approximately equal volume.

Volumes are summed in the same order as in a sequential scan, so results are exact regardless of how
a symbol's trades are partitioned across tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tickwright.operators.candles import OHLC_COLUMNS, merged_ohlc_aggs
from tickwright.operators.joins import lookup_join
from tickwright.operators.percentiles import compute_distribution, percentile
from tickwright.operators.resets import SegmentOutput, ResetRule, scan_with_resets
from tickwright.operators.selection import (
    select_trade_columns,
    order_by_trade_time,
    filter_valid_price_and_volume,
)
from tickwright.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tickwright.storage.batch_table import materialize_with_size_stats

_SEGMENT_SCHEMA = build_schema(
    symbol=STRING,
    first_trade=TIMESTAMP,
    last_trade=TIMESTAMP,
    **dict.fromkeys(OHLC_COLUMNS, DOUBLE),
    trade_count=LONG,
)


def build_volume_bars(trades: DataFrame, medians_per_bar: int = 20) -> DataFrame:
    """Group each symbol's trades into bars of at least ``medians_per_bar`` times its median volume.

    The trade that closes a bar is not split across bars. Only a symbol's last bar can be incomplete.
    """
    trades = select_trade_columns(
        filter_valid_price_and_volume(trades), "price", "volume"
    )
    targets = (
        compute_distribution(
            trades.select("uuid", "symbol", "volume").distinct(), ["symbol"], "volume"
        )
        .groupBy("symbol")
        .agg((percentile("volume", 50) * medians_per_bar).alias("limit"))
    )
    series = order_by_trade_time(
        lookup_join(trades, materialize_with_size_stats(targets), ["symbol"])
    )
    initial_state = {"events": lit(0).cast("long"), "state": lit(0.0)}
    segments = scan_with_resets(
        series.with_rows(series.rows.withColumns(initial_state)),
        VOLUME_BAR_RULE,
        SegmentOutput(
            ["symbol", "trade_timestamp", "price"], _aggregate_segments, _SEGMENT_SCHEMA
        ),
    )
    return segments.groupBy("symbol", (col("events") + 1).alias("bar_no")).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        *merged_ohlc_aggs("step_no", "step_no"),
        F.max("state").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        bool_or("is_event").alias("is_complete"),
    )


def _aggregate_segments(
    trades: pa.RecordBatch, firsts: np.ndarray, lasts: np.ndarray
) -> pa.RecordBatch:
    prices = trades["price"].to_numpy()
    times = trades["trade_timestamp"]
    high_low = np.maximum.reduceat(prices, firsts), np.minimum.reduceat(prices, firsts)
    columns = [trades["symbol"].take(firsts), times.take(firsts), times.take(lasts)]
    columns += [prices[firsts], *high_low, prices[lasts], lasts - firsts + 1]
    return pa.record_batch(columns, _SEGMENT_SCHEMA.names)


def _accumulate_volume(
    filled: float, volumes: np.ndarray, target: float
) -> tuple[np.ndarray, np.ndarray]:
    sums = volumes.copy()
    sums[0] += filled
    return sums.cumsum(out=sums), sums >= target


def _first_bar_close_candidates(volumes: np.ndarray, target: float) -> np.ndarray:
    """Return the indices at which a slice's first bar could close.

    Carried-over volume can only make the bar close earlier than it would starting from zero.
    """
    return np.arange(np.searchsorted(volumes[:-1].cumsum(), target) + 1)


VOLUME_BAR_RULE = ResetRule(
    "volume",
    _accumulate_volume,
    lambda volume: 0.0,
    _first_bar_close_candidates,
    accumulates=True,
)

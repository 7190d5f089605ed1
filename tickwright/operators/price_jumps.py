"""Alerts for prices that deviate beyond a threshold from their anchor (the last alert price)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, zeroifnull

from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import running_max
from tickwright.operators.resets import SegmentOutput, ResetRule, scan_with_resets
from tickwright.operators.selection import (
    select_trade_columns,
    order_by_arrival,
    filter_valid_price,
)
from tickwright.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema

ANCHOR_SCHEMA = build_schema(
    symbol=STRING, anchor=DOUBLE, alert_count=LONG, newest_trade=TIMESTAMP
)
_TRADE_SCHEMA = build_schema(
    uuid=STRING, symbol=STRING, trade_timestamp=TIMESTAMP, price=DOUBLE
)
JUMP_SCHEMA = build_schema(_TRADE_SCHEMA, anchor_price=DOUBLE, alert_no=LONG)


def detect_anchor_changes(
    trades: DataFrame, anchors: DataFrame, threshold: float
) -> DataFrame:
    """Return the trades that change their symbol's anchor, using ``anchors`` as the initial state.

    A symbol's first trade only initialises the anchor and has ``alert_no`` 0. Out-of-order trades
    (older than a trade that arrived earlier) are skipped.
    """
    trade_time = col("trade_timestamp")
    is_in_order = trade_time >= coalesce("newest_trade", trade_time)
    valid_trades = select_trade_columns(
        filter_valid_price(trades), "price", "ingest_timestamp"
    )
    recent_trades = lookup_join(valid_trades, anchors, ["symbol"], "left").filter(
        is_in_order
    )
    series = order_by_arrival(recent_trades.drop("newest_trade")).running(
        newest_trade=running_max(trade_time)
    )
    initial_state = {
        "limit": lit(float(threshold)),
        "events": zeroifnull(col("alert_count") + 1),
        "state": coalesce("anchor", lit(math.nan)),
    }
    segments = scan_with_resets(
        series.with_rows(series.rows.filter(is_in_order).withColumns(initial_state)),
        PRICE_JUMP_RULE,
        SegmentOutput(_TRADE_SCHEMA.names, _take_last_trades, _TRADE_SCHEMA),
    )
    return segments.filter("is_event").select(
        *_TRADE_SCHEMA.names,
        col("state").alias("anchor_price"),
        col("events").alias("alert_no")
    )


def update_anchors(
    anchors: DataFrame, trades: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge a batch of trades and the resulting anchor changes into the anchor state."""
    anchor_updates = changes.select(
        "symbol", col("price").alias("anchor"), col("alert_no").alias("alert_count")
    )
    trade_times = filter_valid_price(trades).select(
        "symbol", col("trade_timestamp").alias("newest_trade")
    )
    return (
        anchors.unionByName(anchor_updates, allowMissingColumns=True)
        .unionByName(trade_times, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            max_by("anchor", "alert_count").alias("anchor"),
            F.max("alert_count").alias("alert_count"),
            F.max("newest_trade").alias("newest_trade"),
        )
    )


def _detect_band_breaches(
    anchor: float, prices: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and a breach flag per price. A missing (NaN) anchor flags every price."""
    return np.full(len(prices), anchor), ~(np.abs(prices / anchor - 1) <= threshold)


def _first_alert_candidates(prices: np.ndarray, threshold: float) -> np.ndarray:
    """Return the indices that could be the first alert, for any initial anchor.

    The first alert must be a new high or low, and all earlier prices must fit in a single band.
    """
    high = np.maximum.accumulate(prices)[:-1]
    low = np.minimum.accumulate(prices)[:-1]
    within_band = high / low * (1 - threshold) <= (1 + threshold) * (1 + 1e-9)
    return np.flatnonzero(
        np.append(True, within_band & ((prices[1:] > high) | (prices[1:] < low)))
    )


def _take_last_trades(
    trades: pa.RecordBatch, firsts: np.ndarray, lasts: np.ndarray
) -> pa.RecordBatch:
    return trades.select(_TRADE_SCHEMA.names).take(lasts)


PRICE_JUMP_RULE = ResetRule(
    "price",
    _detect_band_breaches,
    lambda price: price,
    _first_alert_candidates,
    accumulates=False,
)

"""Streaming jobs that keep candles, prices and alerts up to date."""

from tickwright.plans.live.tables import (
    last_price_stream,
    live_candles_stream,
    price_jump_alerts_stream,
    silent_symbol_alerts_stream,
    tape_match_stream,
    trade_bursts_stream,
    trade_dedup_stream,
    venue_turnover_stream,
)

__all__ = [
    "last_price_stream",
    "live_candles_stream",
    "price_jump_alerts_stream",
    "silent_symbol_alerts_stream",
    "tape_match_stream",
    "trade_bursts_stream",
    "trade_dedup_stream",
    "venue_turnover_stream",
]

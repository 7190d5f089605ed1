"""Jobs that turn trades into candles, indicators and market reports."""

from tickwright.plans.market.candles import (
    gap_filled_minute_prices,
    multi_resolution_bars,
    session_daily_bars,
    volume_bars,
)
from tickwright.plans.market.currencies import (
    cross_venue_spread,
    currency_conversion_routes,
    notional_in_reporting_currency,
    triangular_rate_gaps,
)
from tickwright.plans.market.indicators import (
    bollinger_bands,
    macd_signal,
    max_drawdown,
    realized_volatility,
    relative_strength_index,
)
from tickwright.plans.market.portfolio import (
    asset_class_index,
    breakout_backtest,
    historical_value_at_risk,
)
from tickwright.plans.market.prices import (
    bad_tick_detection,
    hourly_twap,
    running_vwap,
    tick_rule_flow,
    trade_markouts,
)
from tickwright.plans.market.reports import (
    activity_heatmap,
    daily_top_movers,
    largest_trades,
    ticker_board,
    turnover_rollup,
    volume_profile,
)

__all__ = [
    "activity_heatmap",
    "asset_class_index",
    "bad_tick_detection",
    "bollinger_bands",
    "breakout_backtest",
    "cross_venue_spread",
    "currency_conversion_routes",
    "daily_top_movers",
    "gap_filled_minute_prices",
    "historical_value_at_risk",
    "hourly_twap",
    "largest_trades",
    "macd_signal",
    "max_drawdown",
    "multi_resolution_bars",
    "notional_in_reporting_currency",
    "realized_volatility",
    "relative_strength_index",
    "running_vwap",
    "session_daily_bars",
    "tick_rule_flow",
    "ticker_board",
    "trade_markouts",
    "triangular_rate_gaps",
    "turnover_rollup",
    "volume_bars",
    "volume_profile",
]

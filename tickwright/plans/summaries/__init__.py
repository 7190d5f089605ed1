"""Jobs that compute or read mean notional value (price times volume)."""

from tickwright.plans.summaries.batch import (
    mapped_source_summary,
    notional_trailing_mean,
    summary_batch_rebuild,
    summary_latest_revision,
)
from tickwright.plans.summaries.streams import (
    notional_sliding_stream,
    notional_tumbling_stream,
    summary_changelog_late_drop,
    summary_closed_groups_stream,
    summary_future_trade_guard,
    trade_summary_restart,
    trade_summary_stream,
)

__all__ = [
    "mapped_source_summary",
    "notional_sliding_stream",
    "notional_trailing_mean",
    "notional_tumbling_stream",
    "summary_batch_rebuild",
    "summary_changelog_late_drop",
    "summary_closed_groups_stream",
    "summary_future_trade_guard",
    "summary_latest_revision",
    "trade_summary_restart",
    "trade_summary_stream",
]

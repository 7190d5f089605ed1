"""Trade ingestion jobs: subscriptions, the producer, the topic and the detail table."""

from tickwright.plans.ingest.detail import (
    archive_csv_load,
    json_files_to_detail,
    rejected_frame_recovery,
    trade_detail_restart,
    trade_detail_stream,
)
from tickwright.plans.ingest.tickers import (
    subscribe_valid_tickers,
    subscribed_symbol_trades,
    unknown_ticker_report,
)
from tickwright.plans.ingest.topic import (
    detail_replay_to_topic,
    feed_to_topic,
    producer_app,
    topic_decode_status,
    topic_start_from_time,
)
from tickwright.plans.ingest.warehouse import (
    condition_code_usage,
    detail_and_summary_app,
    feed_to_warehouse,
    warehouse_setup,
)

__all__ = [
    "archive_csv_load",
    "condition_code_usage",
    "detail_and_summary_app",
    "detail_replay_to_topic",
    "feed_to_topic",
    "feed_to_warehouse",
    "json_files_to_detail",
    "producer_app",
    "rejected_frame_recovery",
    "subscribe_valid_tickers",
    "subscribed_symbol_trades",
    "topic_decode_status",
    "topic_start_from_time",
    "trade_detail_restart",
    "trade_detail_stream",
    "unknown_ticker_report",
    "warehouse_setup",
]

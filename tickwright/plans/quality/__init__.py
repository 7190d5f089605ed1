"""Data quality jobs for the feed, the topic and the stored trades."""

from tickwright.plans.quality.detail import (
    capture_gaps,
    detail_column_profile,
    detail_validation_quarantine,
    doubled_batch_report,
    ingest_latency_percentiles,
    lateness_allowance_loss,
    tape_reconciliation,
    trade_fingerprint_dedup,
)
from tickwright.plans.quality.feed import (
    feed_connection_health,
    feed_schema_drift,
    subscription_coverage,
    topic_offset_audit,
    topic_throughput,
)

__all__ = [
    "capture_gaps",
    "detail_column_profile",
    "detail_validation_quarantine",
    "doubled_batch_report",
    "feed_connection_health",
    "feed_schema_drift",
    "ingest_latency_percentiles",
    "lateness_allowance_loss",
    "subscription_coverage",
    "tape_reconciliation",
    "topic_offset_audit",
    "topic_throughput",
    "trade_fingerprint_dedup",
]

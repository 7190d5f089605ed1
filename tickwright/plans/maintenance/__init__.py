"""Merge, backfill, compaction and retention jobs for stored tables."""

from tickwright.plans.maintenance.detail import (
    detail_backfill_merge,
    detail_compaction,
    detail_retention_rollup,
    detail_table_lifecycle,
)
from tickwright.plans.maintenance.merges import (
    bars_incremental_refresh,
    summary_current_upsert,
    summary_log_compaction,
    symbol_description_history,
    tape_corrections_merge,
)

__all__ = [
    "bars_incremental_refresh",
    "detail_backfill_merge",
    "detail_compaction",
    "detail_retention_rollup",
    "detail_table_lifecycle",
    "summary_current_upsert",
    "summary_log_compaction",
    "symbol_description_history",
    "tape_corrections_merge",
]

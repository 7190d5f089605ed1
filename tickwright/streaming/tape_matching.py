"""Streaming reconciliation of tape reports against trades.

Either side may arrive days late. A stream-stream join would have to keep every trade in the state
store for that long, and would only emit unmatched reports afterwards. Instead, both sides are stored
in a state table partitioned by date and sorted by time, and each micro-batch reads only the time
ranges around its own rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from tickwright.functions.clock import utc_date
from tickwright.functions.trade import trade_date
from tickwright.operators.joins import get_time_range, collect_time_spans
from tickwright.operators.tape import (
    CLOCK_TOLERANCE,
    MATCH_KEY,
    get_initial_reports,
    match_reports,
)
from tickwright.schemas import LONG, STRING, TIMESTAMP, build_schema
from tickwright.storage.folded_table import MergeOnReadTable
from tickwright.storage.location import Location
from tickwright.streaming.live_tables import LiveTable

MATCH_SCHEMA = build_schema(
    report_id=LONG,
    uuid=STRING,
    trade_ref=LONG,
    symbol=STRING,
    clock_gap_us=LONG,
    executed_at=TIMESTAMP,
)


def start_tape_matching(
    reports: DataFrame,
    trades: DataFrame,
    location: Location,
    horizon: timedelta | None = None,
) -> LiveTable:
    """Match initial reports to trades, with one row per match and a null uuid for unmatched reports.

    An unmatched report is written immediately and appears as unmatched until a match is added. If
    ``horizon`` is set, date partitions that ended at least that long before the latest trade ingest
    time are evicted from state, so late arrivals for those dates find no match.
    """
    time_col = "trade_timestamp"
    events = get_initial_reports(reports).unionByName(
        trades.select("uuid", time_col, *MATCH_KEY, "ingest_timestamp").dropna(),
        allowMissingColumns=True,
    )
    state = MergeOnReadTable(
        location / "memory", events.schema, trade_date(), lambda df: df, time_col
    )
    match_table = MergeOnReadTable(
        location / "table",
        MATCH_SCHEMA,
        utc_date("executed_at"),
        _deduplicate_matches,
        "executed_at",
    )

    def read_match_candidates(rows: DataFrame, staged: Sequence[str] = ()) -> DataFrame:
        spans = collect_time_spans(rows, time_col, CLOCK_TOLERANCE)
        return state.read(state.folders_of(spans.dates, staged)).filter(
            spans.hold(time_col)
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        if state.has_batch(batch_id):
            return
        staged = state.stage(batch_df)
        new_reports = _filter_reports(state.read(staged))
        new_trades = _filter_trades(state.read(staged))
        matches = match_reports(
            new_reports, _filter_trades(read_match_candidates(new_reports, staged))
        )
        if state.exists():
            prior_report_matches = match_reports(
                _filter_reports(read_match_candidates(new_trades)), new_trades
            )
            matches = matches.unionByName(_filter_trades(prior_report_matches))
        match_table.add(matches, batch_id)
        expired_folders = []
        if horizon is not None:
            _, max_ingest_time = get_time_range(new_trades, "ingest_timestamp")
            expired_folders = state.folders_before((max_ingest_time - horizon).date())
        state.commit(staged, expired_folders, batch=batch_id)
        state.compact()

    return LiveTable(
        location, match_table.current, events, write_batch, internal=["executed_at"]
    )


def _filter_trades(rows: DataFrame) -> DataFrame:
    return rows.filter(isnotnull("uuid"))


def _filter_reports(rows: DataFrame) -> DataFrame:
    return rows.filter(isnull("uuid")).drop("uuid")


def _deduplicate_matches(rows: DataFrame) -> DataFrame:
    """Return the distinct matches plus the reports that are still unmatched."""
    matches = _filter_trades(rows).distinct()
    matched_ids = matches.select("report_id").distinct()
    return matches.unionByName(
        rows.filter(isnull("uuid")).join(matched_ids, "report_id", "anti")
    )

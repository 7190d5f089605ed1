"""Summary job: stateful aggregation of the mean of price * volume by symbol and trade time."""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickwright.functions.clock import SECOND, to_micros, micros_between
from tickwright.operators.messages import with_ingest_metadata
from tickwright.operators.summary import summarize
from tickwright.schemas import LONG, TIMESTAMP, TRADE_SCHEMA, build_schema
from tickwright.storage.batch_table import Sink
from tickwright.storage.location import Location
from tickwright.streaming.runner import Trigger, processing_time_trigger, start_stream

DEFAULT_WATERMARK_DELAY = 15 * SECOND
MAX_CLOCK_SKEW = 15 * SECOND
SUMMARY_INTERVAL = 10 * SECOND
SUMMARY_TRIGGER = processing_time_trigger(SUMMARY_INTERVAL)

LATE_DROPS_SCHEMA = build_schema(
    batch_no=LONG, late_groups=LONG, forgotten_groups=LONG, open_groups=LONG
)
RECORD_METADATA_SCHEMA = build_schema(
    partition_id=LONG, record_offset=LONG, appended_at=TIMESTAMP
)
FUTURE_TRADE_SCHEMA = build_schema(TRADE_SCHEMA, RECORD_METADATA_SCHEMA)


def split_future_trades(
    trades: DataFrame, max_clock_skew: timedelta = MAX_CLOCK_SKEW
) -> tuple[DataFrame, DataFrame]:
    """Split trades into valid and future-dated DataFrames.

    A trade is future-dated if its timestamp is more than ``max_clock_skew`` after ``appended_at``.
    A single such trade would advance the watermark so far that all subsequent trades are late.
    """
    skew_us = micros_between("appended_at", "trade_timestamp")
    is_future = (skew_us > to_micros(max_clock_skew)).eqNullSafe(True)
    return trades.where(~is_future).drop(*RECORD_METADATA_SCHEMA.names), trades.where(
        is_future
    )


def start_summary_stream(
    trades: DataFrame,
    summary: Sink,
    checkpoint: Location,
    *,
    lateness: timedelta | None = DEFAULT_WATERMARK_DELAY,
    trigger: Trigger = SUMMARY_TRIGGER,
    **extra_aggs: Column,
) -> StreamingQuery:
    """Append the groups updated by each micro-batch to ``summary``, with new ingest metadata.

    A trade in batch N is dropped if it is at least ``lateness`` older than the latest trade seen
    through batch N-2. ``extra_aggs`` are additional aggregates to store alongside the mean.
    """
    return start_stream(
        summarize(trades, lateness, **extra_aggs),
        lambda batch_df, batch_id: summary.append(
            with_ingest_metadata(batch_df), batch_id
        ),
        checkpoint,
        trigger,
        mode="update",
    )


def start_closed_groups_stream(
    trades: DataFrame,
    sink: Sink,
    checkpoint: Location,
    *,
    lateness: timedelta = DEFAULT_WATERMARK_DELAY,
    trigger: Trigger = SUMMARY_TRIGGER,
) -> StreamingQuery:
    """Append each group once, when the watermark closes it. Open groups stay in checkpointed state.

    Trades with a null timestamp are filtered out because their groups would never close.
    """
    groups = summarize(trades.where(isnotnull("trade_timestamp")), lateness)
    return start_stream(groups, sink.append, checkpoint, trigger)


class LateDropLog:
    """Collects a summary stream's per-batch counts of late, evicted and open groups."""

    def __init__(self, query: StreamingQuery):
        self._query = query
        self._batches: dict[int, StreamingQueryProgress] = {}

    def poll(self) -> None:
        """Record progress for completed batches. Spark retains only the most recent updates."""
        for progress in self._query.recentProgress:
            if "addBatch" in progress.durationMs:
                self._batches[progress.batchId] = progress

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the recorded batch metrics as a DataFrame with ``LATE_DROPS_SCHEMA``."""
        rows = [
            (
                batch_no,
                state.numRowsDroppedByWatermark,
                state.numRowsRemoved,
                state.numRowsTotal,
            )
            for batch_no, progress in self._batches.items()
            for state in progress.stateOperators
        ]
        table = pa.Table.from_struct_array(
            pa.array(rows, to_arrow_type(LATE_DROPS_SCHEMA))
        )
        return spark.createDataFrame(table, LATE_DROPS_SCHEMA)

"""One-minute candles, updated incrementally from daily loads."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickwright.functions.clock import MINUTE, floor_time, utc_date
from tickwright.functions.trade import trade_order
from tickwright.maintenance.loads import day_bounds
from tickwright.operators.candles import (
    CANDLE_BOUND_COLUMNS,
    OHLC_COLUMNS,
    candle_aggs,
    candle_bound_aggs,
    merged_candle_aggs,
)
from tickwright.operators.joins import get_time_range
from tickwright.operators.selection import filter_valid_price_and_volume
from tickwright.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tickwright.storage.location import Location, create_workspace
from tickwright.storage.versioned_table import VersionedTable, partition_of

_TRADE_ORDER_SCHEMA = build_schema(trade_timestamp=TIMESTAMP, uuid=STRING)
STORED_CANDLE_SCHEMA = build_schema(
    symbol=STRING,
    minute_start=TIMESTAMP,
    **dict.fromkeys(OHLC_COLUMNS, DOUBLE),
    volume=DOUBLE,
    trade_count=LONG,
    last_load=DATE,
    opened_by=_TRADE_ORDER_SCHEMA,
    closed_by=_TRADE_ORDER_SCHEMA,
)


class MinuteCandleTable:
    """A table of one-minute candles partitioned by date.

    Each candle records its opening and closing trades, so late-arriving trades can be merged
    without rereading earlier ones.
    """

    def __init__(self, location: Location):
        self.table = VersionedTable(
            location, STORED_CANDLE_SCHEMA, utc_date("minute_start")
        )

    def catch_up(self, trades: DataFrame) -> None:
        """Merge unprocessed trades into the table as one load per UTC ingest date.

        The table tracks the ingest time ranges already applied, and the scan skips them. A refresh
        at noon therefore loads the morning, and a later one loads the rest of that day. The input
        must contain all trades in a contiguous ingest time range; trades from the same batch are
        stored together.
        """
        ingest_time = col("ingest_timestamp")
        applied_ranges = self._applied()
        for start, end in applied_ranges:
            trades = trades.filter((ingest_time <= start) | (ingest_time >= end))
        # Rows at the endpoints of applied ranges are still included, so the new range connects to them.
        start, end = get_time_range(trades, "ingest_timestamp")
        pending = filter_valid_price_and_volume(trades).filter(
            ~ingest_time.isin(
                [endpoint for time_range in applied_ranges for endpoint in time_range]
            )
        )
        minute_start = floor_time("trade_timestamp", MINUTE).alias("minute_start")
        candles = pending.groupBy(
            minute_start, "symbol", utc_date(ingest_time).alias("last_load")
        ).agg(
            *candle_aggs(trade_order()),
            *candle_bound_aggs(trade_order(), trade_order()),
        )
        workspace = create_workspace(trades.sparkSession, "candle-loads")
        staging_table = VersionedTable(
            workspace, STORED_CANDLE_SCHEMA, col("last_load")
        )
        for folder in staging_table.stage(candles):
            _, day_end = day_bounds(date.fromisoformat(partition_of(folder)))
            load_id = f"{start.isoformat()}/{min(end, day_end).isoformat()}"
            self.table.merge(staging_table.read([folder]), _merge_candles, load_id)
        workspace.remove()

    def read(self) -> DataFrame:
        return self.table.read().drop(*CANDLE_BOUND_COLUMNS)

    def _applied(self) -> list[tuple[datetime, datetime]]:
        """Return the applied ingest time ranges, merging any that overlap."""
        load_ids = self.table.version().loads
        load_ranges = (
            map(datetime.fromisoformat, load_id.split("/")) for load_id in load_ids
        )
        merged_ranges: list[tuple[datetime, datetime]] = []
        for start, end in sorted(map(tuple, load_ranges)):
            if merged_ranges and start <= merged_ranges[-1][1]:
                start = merged_ranges[-1][0]
                end = max(end, merged_ranges.pop()[1])
            merged_ranges.append((start, end))
        return merged_ranges


def _merge_candles(stored: DataFrame, new: DataFrame) -> DataFrame:
    return (
        stored.unionByName(new)
        .groupBy("minute_start", "symbol")
        .agg(
            *merged_candle_aggs(*CANDLE_BOUND_COLUMNS),
            *candle_bound_aggs(*CANDLE_BOUND_COLUMNS),
            F.max("last_load").alias("last_load"),
        )
    )

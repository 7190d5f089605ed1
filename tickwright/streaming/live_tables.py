"""Tables maintained incrementally by streams: windowed means, candles, last prices and bursts.

When ``lateness`` is set, Spark keeps open windows in state and drops trades behind the watermark.
Otherwise no late trades are dropped, and each batch is aggregated statelessly to avoid unbounded
state growth. In both cases a batch appends only its changed rows, exactly once, and the table
merges them on read (see ``storage.folded_table``).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwright.functions.clock import MINUTE, SECOND, format_interval, utc_date
from tickwright.functions.trade import notional
from tickwright.operators.bursts import (
    BURST_SCHEMA,
    compute_partial_bursts,
    merge_bursts,
    sessionize_trades,
)
from tickwright.operators.candles import (
    CANDLE_BOUND_COLUMNS,
    candle_aggs,
    candle_bound_aggs,
    merged_candle_aggs,
)
from tickwright.operators.frames import parse_frames
from tickwright.operators.joins import lookup_join, collect_time_spans
from tickwright.operators.messages import explode_trades
from tickwright.operators.selection import (
    filter_valid_price,
    filter_valid_price_and_volume,
)
from tickwright.operators.summary import (
    RECENT_SPAN,
    merged_windowed_mean_aggs,
    compute_windowed_mean,
)
from tickwright.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from tickwright.session import cached
from tickwright.storage.batch_table import BatchTable, force_evaluation
from tickwright.storage.folded_table import MergeOnReadTable
from tickwright.storage.location import Location
from tickwright.storage.versioned_table import VersionedTable
from tickwright.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    BatchWriter,
    Trigger,
    drain,
    start_stream,
)

VENUE_TURNOVER_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    venue=STRING,
    quote_asset=STRING,
    trade_count=LONG,
    turnover=DOUBLE,
    busiest_symbol=STRING,
)
# Column pruning does not cross the micro-batch boundary, so streams select these columns up front.
_TRADE_VALUE_COLUMNS = ("symbol", "trade_timestamp", "price", "volume")
_REVISION_COLUMN = "revision"


@dataclass(frozen=True)
class LiveTable:
    """A streaming DataFrame paired with its output table, which is read through ``rows``.

    The table and checkpoint are stored under ``location``; reusing it resumes the job.
    The ``internal`` columns are stored only so that later batches can be merged in.
    """

    location: Location
    rows: Callable[[], DataFrame]
    stream: DataFrame
    write_batch: BatchWriter
    mode: str = "append"
    internal: Sequence[str] = ()

    def start(self, trigger: Trigger = ZERO_INTERVAL_TRIGGER) -> StreamingQuery:
        """Start the streaming query that updates the table in the background."""
        checkpoint = self.location / "checkpoint"
        return start_stream(
            self.stream, self.write_batch, checkpoint, trigger, self.mode
        )

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the table."""
        drain(self.start(AVAILABLE_NOW_TRIGGER))
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.rows().drop(_REVISION_COLUMN, *self.internal)


class _UpsertTable(MergeOnReadTable):
    """A merge-on-read table that upserts by ``keys`` and is partitioned by the date of ``time``."""

    def __init__(
        self, location: Location, schema: StructType, keys: Sequence[str], time: str
    ):
        def get_latest_records(df: DataFrame) -> DataFrame:
            latest = max_by(struct(*df.columns), _REVISION_COLUMN).alias("latest")
            return df.groupBy(*keys).agg(latest).select("latest.*")

        super().__init__(
            location,
            build_schema(schema, revision=LONG),
            utc_date(time),
            get_latest_records,
            time,
        )

    def add(
        self, rows: DataFrame, batch: str | None = None, load: str | None = None
    ) -> None:
        revision = lit(self.version().number).cast("long")
        super().add(rows.withColumn(_REVISION_COLUMN, revision), batch, load)


def _with_watermark(trades: DataFrame, lateness: timedelta) -> DataFrame:
    return trades.withWatermark("trade_timestamp", format_interval(lateness))


def _start_symbol_window_aggregation(
    trades: DataFrame,
    location: Location,
    lateness: timedelta | None,
    aggregate: Callable[[DataFrame], DataFrame],
    merged: Sequence[Column],
    start: str = "window_start",
    on_change: Callable[[MergeOnReadTable, DataFrame, str], None] | None = None,
) -> LiveTable:
    """Build a live table of ``aggregate(trades)``, partitioned by the date of its ``start`` column.

    ``merged`` holds the expressions that merge partial aggregates across batches. ``on_change``
    is called with the windows each batch updated, and is called again if the batch is retried.
    """
    keys = ["symbol", start]
    schema = aggregate(trades).schema

    def merge_partial_aggs(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*merged)

    def write_updates(updates_df: DataFrame, label: str) -> None:
        if lateness is not None and table.has_batch(label):
            force_evaluation(updates_df)
        if on_change is None:
            table.add(updates_df, label)
            return
        with cached(updates_df):
            table.add(updates_df, label)
            on_change(table, updates_df, label)

    if lateness is None:
        table = MergeOnReadTable(
            location / "table", schema, utc_date(start), merge_partial_aggs, start
        )
        return LiveTable(
            location,
            table.current,
            trades,
            lambda df, label: write_updates(aggregate(df), label),
        )
    table = _UpsertTable(location / "table", schema, keys, start)
    return LiveTable(
        location,
        table.current,
        aggregate(_with_watermark(trades, lateness)),
        write_updates,
        "update",
    )


def windowed_means(
    trades: DataFrame,
    location: Location,
    length: timedelta = RECENT_SPAN,
    slide: timedelta | None = None,
    lateness: timedelta | None = None,
) -> LiveTable:
    """Track mean trade value per symbol over tumbling windows, or sliding ones if ``slide`` is set."""
    means = _start_symbol_window_aggregation(
        trades.select(*_TRADE_VALUE_COLUMNS),
        location,
        lateness,
        aggregate=lambda df: compute_windowed_mean(df, length, slide),
        merged=merged_windowed_mean_aggs(),
    )
    return replace(means, internal=["valued_trades"])


def start_minute_candles(
    frames: DataFrame, location: Location, lateness: timedelta | None = None
) -> LiveTable:
    """Build one-minute candles directly from the feed's JSON frames, which may arrive out of order."""
    sort_key = struct("trade_timestamp", "message_id", "position")
    agg_exprs = [*candle_aggs(sort_key), *candle_bound_aggs(sort_key, sort_key)]
    candles = _start_symbol_window_aggregation(
        filter_valid_price_and_volume(
            explode_trades(parse_frames(frames), "message_id", "position")
        ),
        location,
        lateness,
        aggregate=lambda df: _aggregate_by_window(
            df, MINUTE, "minute_start", *agg_exprs
        ),
        merged=[
            *merged_candle_aggs(*CANDLE_BOUND_COLUMNS),
            *candle_bound_aggs(*CANDLE_BOUND_COLUMNS),
        ],
        start="minute_start",
    )
    return replace(candles, internal=CANDLE_BOUND_COLUMNS)


def _aggregate_by_window(
    trades: DataFrame, duration: timedelta, start: str, *agg_exprs: Column
) -> DataFrame:
    window = F.window("trade_timestamp", format_interval(duration))
    agg_df = trades.groupBy("symbol", window).agg(*agg_exprs)
    return agg_df.withColumn("window", col("window.start")).withColumnRenamed(
        "window", start
    )


def last_prices(trades: DataFrame, location: Location) -> LiveTable:
    """Track the latest trade and trade count per symbol. Late trades only update the count."""
    latest_trade = F.max(struct("trade_timestamp", "uuid", "price", "volume"))
    fields = [
        latest_trade[name].alias(name)
        for name in ("uuid", "trade_timestamp", "price", "volume")
    ]
    prices_df = (
        filter_valid_price(trades)
        .groupBy("symbol")
        .agg(*fields, count("*").alias("trade_count"))
    )
    table = VersionedTable(location / "table", prices_df.schema)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # Rows hold cumulative totals, so retrying a batch is idempotent.
        table.upsert(batch_df, ["symbol"])

    return LiveTable(location, table.read, prices_df, write_batch, "update")


def bursts(
    trades: DataFrame,
    location: Location,
    quiet: timedelta = 15 * SECOND,
    lateness: timedelta | None = None,
) -> LiveTable:
    """Sessionize each symbol's trades into bursts with no gap longer than ``quiet``.

    When ``lateness`` is set, a burst is appended once its session closes. Otherwise a late trade
    can still bridge two bursts, so each batch appends partial bursts and the table merges those
    within the session gap.
    """
    trades = filter_valid_price_and_volume(trades).select(*_TRADE_VALUE_COLUMNS)
    if lateness is not None:
        closed_bursts_table = BatchTable(location / "table", BURST_SCHEMA)
        sessions_df = sessionize_trades(_with_watermark(trades, lateness), quiet)
        return LiveTable(
            location, closed_bursts_table.read, sessions_df, closed_bursts_table.append
        )

    def merge_partial_bursts(df: DataFrame) -> DataFrame:
        return merge_bursts(df, quiet)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table.add(merge_partial_bursts(compute_partial_bursts(batch_df, quiet)), label)

    table = MergeOnReadTable(
        location / "table",
        BURST_SCHEMA,
        utc_date("burst_start"),
        merge_partial_bursts,
        "burst_start",
    )
    return LiveTable(location, table.current, trades, write_batch)


def start_venue_turnover(
    trades: DataFrame,
    instruments: DataFrame,
    location: Location,
    lateness: timedelta | None = None,
) -> LiveTable:
    """Track five-minute turnover and the most traded symbol per venue and quote asset.

    Trades are pre-aggregated by symbol and window to avoid skew from high-volume venues. After
    each batch, venue totals are recomputed for the affected windows.
    """
    keys = ["window_start", "venue", "quote_asset"]
    venue_table = _UpsertTable(
        location / "venues", VENUE_TURNOVER_SCHEMA, keys, "window_start"
    )
    listings_df = instruments.select("symbol", "venue", "quote_asset")

    def aggregate_by_venue(symbol_totals_df: DataFrame) -> DataFrame:
        return (
            lookup_join(symbol_totals_df, listings_df, ["symbol"], "left")
            .groupBy(*keys)
            .agg(
                F.sum("trades").alias("trade_count"),
                F.sum(when(isnotnull("quote_asset"), col("value"))).alias("turnover"),
                min_by("symbol", struct(-col("trades"), "symbol")).alias(
                    "busiest_symbol"
                ),
            )
        )

    def refresh_venues(
        symbol_table: MergeOnReadTable, updates_df: DataFrame, label: str
    ) -> None:
        spans = collect_time_spans(updates_df, "window_start")
        candidates_df = symbol_table.current(
            symbol_table.folders_of(spans.dates)
        ).filter(spans.hold("window_start"))
        windows_df = updates_df.select("window_start").distinct()
        venue_table.add(
            aggregate_by_venue(
                lookup_join(candidates_df, windows_df, ["window_start"], "semi")
            ),
            label,
        )

    agg_exprs = [count("*").alias("trades"), F.sum(notional()).alias("value")]
    symbol_totals = _start_symbol_window_aggregation(
        filter_valid_price_and_volume(trades).select(*_TRADE_VALUE_COLUMNS),
        location,
        lateness,
        aggregate=lambda df: _aggregate_by_window(
            df, 5 * MINUTE, "window_start", *agg_exprs
        ),
        merged=[F.sum(name).alias(name) for name in ("trades", "value")],
        on_change=refresh_venues,
    )
    return replace(symbol_totals, rows=venue_table.current)

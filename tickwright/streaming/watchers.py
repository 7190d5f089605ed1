"""Streams that remember something about earlier trades: duplicates, price anchors and silences.

They read trades in arrival order and use ``ingest_timestamp`` as their only clock, so results do
not depend on how the stream is cut into batches. A batch that goes back in time is refused.

What they remember is a table rather than per-key state. That lets each batch be reduced by
ordinary aggregations first, where per-key state would send all rows of a hot key to one task. The
memory is published after the output and records its batch, so a retry either finds the batch done
or repeats it from the same memory.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    isnotnull,
    isnull,
    lead,
    unix_micros,
)

from tickwright.functions.clock import MINUTE, interval_index, shift_time, utc_date
from tickwright.operators.duplicates import sightings
from tickwright.operators.joins import max_subquery
from tickwright.operators.price_jumps import (
    ANCHOR_SCHEMA,
    JUMP_SCHEMA,
    update_anchors,
    detect_anchor_changes,
)
from tickwright.schemas import (
    BOOLEAN,
    DETAIL_SCHEMA,
    STRING,
    TIMESTAMP,
    TRADE_SCHEMA,
    build_schema,
)
from tickwright.session import cached
from tickwright.storage.batch_table import BatchTable
from tickwright.storage.location import Location
from tickwright.storage.versioned_table import VersionedTable
from tickwright.streaming.live_tables import LiveTable
from tickwright.streaming.runner import BatchWriter

RECENT_TRADE_SCHEMA = build_schema(TRADE_SCHEMA, last_seen=TIMESTAMP)
SYMBOL_ACTIVITY_SCHEMA = build_schema(
    symbol=STRING, last_seen=TIMESTAMP, alerted=BOOLEAN
)
INACTIVITY_ALERT_SCHEMA = build_schema(
    symbol=STRING, last_seen=TIMESTAMP, alert_at=TIMESTAMP, resumed_at=TIMESTAMP
)

StateWriter = Callable[[DataFrame], None]


class OutOfOrder(RuntimeError):
    """A batch holds trades that were stored before those of an earlier batch."""


def _make_idempotent_writer(
    memory: VersionedTable, step: Callable[[DataFrame, str, StateWriter], None]
) -> BatchWriter:
    """Call ``step(batch, label, remember)`` for each new batch; it ends by remembering rows."""

    def write_batch(batch: DataFrame, label: str) -> None:
        if memory.has_batch(label):
            return
        time = unix_micros("ingest_timestamp")
        reached = memory.version().notes.get("reached")
        first, last = batch.select(F.min(time), F.max(time)).first()
        if first is None:
            return
        if reached is not None and first < reached:
            raise OutOfOrder(
                f"batch {label} starts {reached - first} microseconds too early"
            )
        step(batch, label, lambda rows: memory.replace(rows, label, reached=last))

    return write_batch


def deduplicated_trades(
    trades: DataFrame, location: Location, horizon: timedelta = 10 * MINUTE
) -> LiveTable:
    """The trades that no copy precedes within the horizon; older trades are forgotten."""
    kept = BatchTable(location / "table", DETAIL_SCHEMA)
    memory = VersionedTable(location / "memory", RECENT_TRADE_SCHEMA)

    def step(batch: DataFrame, label: str, remember: StateWriter) -> None:
        with cached(sightings(batch, memory.read(), horizon)) as seen:
            kept.append(seen.filter("is_fresh").select(*DETAIL_SCHEMA.names), label)
            recent = (
                seen.filter(
                    shift_time("last_seen", horizon) >= max_subquery(seen, "last_seen")
                )
                .groupBy(*TRADE_SCHEMA.names)
                .agg(F.max("last_seen").alias("last_seen"))
            )
            remember(recent)

    return LiveTable(location, kept.read, trades, _make_idempotent_writer(memory, step))


def price_jump_alerts(
    trades: DataFrame, location: Location, threshold: float = 0.01
) -> LiveTable:
    """An alert for each trade more than ``threshold`` away from its symbol's last alert."""
    alerts = BatchTable(location / "table", JUMP_SCHEMA)
    memory = VersionedTable(location / "memory", ANCHOR_SCHEMA)

    def step(batch: DataFrame, label: str, remember: StateWriter) -> None:
        anchors = memory.read()
        with cached(detect_anchor_changes(batch, anchors, threshold)) as changes:
            alerts.append(changes.filter(col("alert_no") > 0), label)
            remember(update_anchors(anchors, batch, changes))

    trades = trades.drop("trade_conditions", "volume")
    return LiveTable(
        location, alerts.read, trades, _make_idempotent_writer(memory, step)
    )


def silence_alerts(
    trades: DataFrame, location: Location, patience: timedelta = 30 * MINUTE
) -> LiveTable:
    """An alert for each symbol unseen for longer than ``patience``, closed when it returns.

    Any other row moves the clock, so an alert does not wait for its symbol's next trade.
    """
    alerts = VersionedTable(
        location / "table", INACTIVITY_ALERT_SCHEMA, utc_date("last_seen")
    )
    memory = VersionedTable(location / "memory", SYMBOL_ACTIVITY_SCHEMA)

    def step(batch: DataFrame, label: str, remember: StateWriter) -> None:
        with cached(_compute_activity_spans(batch, memory.read(), patience)) as spans:
            silent_until = coalesce("resumed_at", max_subquery(spans, "last_seen"))
            judged = (
                spans.filter(isnotnull("symbol"))
                .withColumn("alert_at", shift_time("last_seen", patience))
                .withColumn("overdue", silent_until > col("alert_at"))
            )
            is_news = isnotnull("resumed_at") | ~col("alerted").eqNullSafe(True)
            changed = judged.filter(col("overdue") & is_news)
            alerts.upsert(
                changed.select(*INACTIVITY_ALERT_SCHEMA.names), ["symbol", "last_seen"]
            )
            latest = judged.filter(isnull("resumed_at")).withColumn(
                "alerted", col("overdue")
            )
            remember(latest.select(*SYMBOL_ACTIVITY_SCHEMA.names))

    trades = trades.select("symbol", "ingest_timestamp")
    return LiveTable(
        location, alerts.read, trades, _make_idempotent_writer(memory, step)
    )


def _compute_activity_spans(
    trades: DataFrame, remembered: DataFrame, patience: timedelta
) -> DataFrame:
    """When each symbol was last seen in each interval of ``patience``, and when it next was.

    No long silence fits inside such an interval, so the rows in between are not needed.
    """
    spans = trades.groupBy(
        "symbol", interval_index("ingest_timestamp", patience).alias("cell")
    ).agg(
        F.min("ingest_timestamp").alias("first_seen"),
        F.max("ingest_timestamp").alias("last_seen"),
    )
    in_order = Window.partitionBy("symbol").orderBy(asc_nulls_first("cell"))
    return spans.unionByName(remembered, allowMissingColumns=True).withColumn(
        "resumed_at", lead("first_seen").over(in_order)
    )

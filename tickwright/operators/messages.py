"""Convert between binary records, envelope structs and trade rows.

Everything except ``pack_trades`` also supports streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    create_map,
    current_timestamp,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    posexplode,
    raise_error,
    sort_array,
    struct,
    unix_millis,
    when,
)

from tickwright.functions.avro import get_codec
from tickwright.functions.clock import floor_div, from_epoch_millis
from tickwright.functions.trade import TRADE_ORDER
from tickwright.operators.ordered import SlicedSeries, running_sum
from tickwright.schemas import TRADE_SCHEMA, Envelope

TRADES_PER_MESSAGE = 100


@dataclass(frozen=True)
class TradeFilter:
    """Filter for the trades in decoded messages. Keeps all trades by default."""

    message_types: Sequence[str] | None = None
    drop_null_trades: bool = False

    def trades(self, messages: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return one row per trade that passes the filter, along with ``passthrough_cols``."""
        if self.message_types is not None:
            messages = messages.filter(
                col("message.type").isin(list(self.message_types))
            )
        trades = explode_trades(messages, *passthrough_cols)
        return (
            trades.dropna("all", subset=TRADE_SCHEMA.names)
            if self.drop_null_trades
            else trades
        )


ALL_TRADES = TradeFilter()


def decode_records(
    records: DataFrame, envelope: Envelope | None = None, strict: bool = False
) -> DataFrame:
    """Decode ``payload`` into ``message``. Failures yield null, or raise an error if ``strict``."""
    message = get_codec(records.sparkSession, envelope).decode(col("payload"))
    if strict:
        error_message = format_string(
            "undecodable record in partition %d at offset %d",
            "partition_id",
            "record_offset",
        )
        # A filter-based check could be reordered after filters that drop null messages.
        message = coalesce(message, raise_error(error_message))
    return records.withColumn("message", message)


def encode_messages(
    messages: DataFrame, headers: dict[str, Column], envelope: Envelope | None = None
) -> DataFrame:
    """Serialize each ``message`` as a topic record with a ``payload`` and string ``headers``."""
    payload = get_codec(messages.sparkSession, envelope).encode(col("message"))
    entries = [(lit(name), value.cast("string")) for name, value in headers.items()]
    header_map = create_map(*chain(*entries)).cast("map<string, string>")
    return messages.select(payload.alias("payload"), header_map.alias("headers"))


def explode_trades(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``message.data`` into one row per trade. A null element becomes an all-null trade.

    ``passthrough_cols`` lists extra columns to retain, and may include the element's ``position``.
    """
    exploded = messages.select(
        "*", posexplode("message.data").alias("position", "trade")
    )
    return exploded.select(
        col("trade.c").alias("trade_conditions"),
        col("trade.p").alias("price"),
        col("trade.s").alias("symbol"),
        from_epoch_millis(col("trade.t")).alias("trade_timestamp"),
        col("trade.v").alias("volume"),
        *passthrough_cols,
    )


def with_ingest_metadata(df: DataFrame) -> DataFrame:
    """Add a random ``uuid`` and the processing time as ``ingest_timestamp`` to each row."""
    return df.withColumns(
        {"uuid": expr("uuid()"), "ingest_timestamp": current_timestamp()}
    )


def with_decode_status(decoded: DataFrame) -> DataFrame:
    """Return each record's decode status and counts, retaining ``payload`` only if undecodable."""
    data = col("message.data")
    is_decoded = isnotnull("message")
    status = (
        when(~is_decoded, "undecodable")
        .when(data.isNull(), "no_data")
        .when(array_size(data) == 0, "empty")
        .otherwise("ok")
    )
    trades = when(is_decoded, coalesce(data, array()))
    return decoded.select(
        "partition_id",
        "record_offset",
        status.alias("status"),
        col("message.type").alias("message_type"),
        array_size(trades).alias("trade_count"),
        array_size(F.filter(trades, lambda trade: trade.isNull())).alias("null_trades"),
        length("payload").alias("payload_bytes"),
        when(~is_decoded, col("payload")).alias("payload"),
    )


def pack_trades(
    trades: DataFrame, trades_per_message: int = TRADES_PER_MESSAGE
) -> DataFrame:
    """Deduplicate each ingest batch by uuid and pack it into numbered messages in trade order."""

    def deduplicate_by_uuid(df: DataFrame, *group_cols: str) -> DataFrame:
        # Grouping by the numeric columns as well would normalize -0.0 to 0.0.
        return df.dropDuplicates([*group_cols, "uuid"])

    series = SlicedSeries.by_size(
        trades, ["ingest_timestamp"], TRADE_ORDER, fold=deduplicate_by_uuid
    )
    deduplicated = series.with_rows(
        deduplicate_by_uuid(series.rows, *series.slice_key, "trade_timestamp")
    )
    numbered = deduplicated.running(trade_no=running_sum(lit(1))).rows
    message_no = (floor_div(col("trade_no") - 1, trades_per_message) + 1).cast("int")
    trade_struct = struct(
        col("trade_conditions").alias("c"),
        col("price").alias("p"),
        col("symbol").alias("s"),
        unix_millis("trade_timestamp").alias("t"),
        col("volume").alias("v"),
    )
    data = sort_array(collect_list(struct("trade_no", trade_struct.alias("trade"))))[
        "trade"
    ]
    return numbered.groupBy("ingest_timestamp", message_no.alias("message_no")).agg(
        struct(data.alias("data"), lit("trade").alias("type")).alias("message")
    )

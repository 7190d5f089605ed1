"""Data quality checks for the raw feed: connection health, delivery coverage and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    array_union,
    coalesce,
    col,
    count_if,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from tickwright.functions.clock import MILLISECOND, floor_div, to_micros, micros_between
from tickwright.functions.strict_json import (
    json_type_for,
    get_elements,
    json_type,
    get_member,
    members,
    normalize_json_shape,
    with_parsed_json,
)
from tickwright.operators.frames import ERROR, PING, parse_frames
from tickwright.operators.messages import explode_trades
from tickwright.operators.ordered import SlicedSeries, running_last
from tickwright.schemas import Envelope
from tickwright.session import get_shuffle_partitions
from tickwright.storage.location import materialize


def compute_connection_health(frames: DataFrame, ticker_lists: DataFrame) -> DataFrame:
    """Compute frame, trade and consecutive-duplicate counts and the longest gap per connection.

    Frames are parsed once and reduced to a validation result and a payload hash before sorting.
    """
    is_accepted = isnull("rejection")
    rejection = col("rejection")
    frame_summaries = parse_frames(frames).select(
        "connection_id",
        "received_at",
        "message_id",
        rejection,
        array_size("message.data").alias("trades"),
        when(is_accepted, unhex(sha2("payload", 256))).alias("digest"),
    )
    order_cols = ["received_at", "message_id"]
    series = SlicedSeries.by_size(
        materialize(frame_summaries), ["connection_id"], order_cols
    )
    with_previous = series.preceding(
        previous=running_last(struct("received_at", "digest"))
    ).rows
    counts = {
        "frame_count": F.count("*"),
        "accepted_frames": count_if(is_accepted),
        "ping_frames": count_if(rejection == PING),
        "error_frames": count_if(rejection == ERROR),
        "bad_frames": count_if(~rejection.isin(PING, ERROR)),
        "trade_count": F.sum("trades"),
        "repeated_frames": count_if(col("digest") == col("previous.digest")),
    }
    max_gap_micros = F.max(micros_between("previous.received_at", "received_at"))
    health = with_previous.groupBy("connection_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        floor_div(max_gap_micros, to_micros(MILLISECOND)).alias("longest_silence_ms"),
    )
    all_connections = health.join(
        ticker_lists.select("connection_id"), "connection_id", "full"
    )
    return all_connections.fillna(0, list(counts))


def compute_delivery_coverage(
    frames: DataFrame, validated_tickers: DataFrame
) -> DataFrame:
    """Return the delivery ``status`` of each subscribed or received symbol, per connection.

    Subscribed symbols are 'delivering' if they have trades and 'silent' otherwise. Symbols with
    trades but no subscription are 'unsubscribed'.
    """
    keys = ["connection_id", "symbol"]
    trades = explode_trades(parse_frames(frames), "connection_id", "received_at")
    subscriptions = validated_tickers.filter("subscribed").withColumnRenamed(
        "ticker", "symbol"
    )
    trade_count = F.count("received_at")
    status = (
        when(F.count("subscribed") == 0, "unsubscribed")
        .when(trade_count == 0, "silent")
        .otherwise("delivering")
    )
    return (
        trades.filter(isnotnull("symbol"))
        .unionByName(subscriptions, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            status.alias("status"),
            trade_count.alias("trade_count"),
            F.max("received_at").alias("last_received"),
        )
    )


def _extract_json_fields(value: Column, location: str) -> Column:
    """Return the location, name and JSON type of each field, or an empty array for non-objects."""
    fields = transform(
        map_entries(members(value)),
        lambda entry: struct(
            lit(location).alias("found_in"),
            entry["key"].alias("field_name"),
            json_type(entry["value"]).alias("json_kind"),
        ),
    )
    return coalesce(fields, array())


def detect_schema_drift(
    frames: DataFrame, envelope: Envelope | None = None
) -> DataFrame:
    """List each field and JSON type seen in frames or trades, and whether the schema declares it.

    Frames that differ only in their values are grouped first, so each shape is parsed only once.
    """
    schema = (envelope or Envelope.load()).struct
    record_schemas = {"envelope": schema, "trade": schema["data"].dataType.elementType}
    declared_fields = [
        [location, field.name, type_name]
        for location, record_schema in record_schemas.items()
        for field in record_schema
        for type_name in (json_type_for(field.dataType), "null")
    ]
    document = col("document")
    trades = coalesce(get_elements(get_member(document, "data")), array())
    observed_fields = array_union(
        _extract_json_fields(document, "envelope"),
        flatten(transform(trades, lambda trade: _extract_json_fields(trade, "trade"))),
    )
    field_keys = ("found_in", "field_name", "json_kind")
    shapes = frames.groupBy(
        normalize_json_shape(col("payload"), schema).alias("shape")
    ).agg(
        F.count("*").alias("frames"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    return (
        with_parsed_json(
            shapes.repartition(get_shuffle_partitions(frames.sparkSession)),
            "shape",
            "document",
        )
        .select("frames", "first", "last", inline(observed_fields))
        .groupBy(*field_keys)
        .agg(
            F.sum("frames").alias("frame_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn(
            "declared", array_contains(lit(declared_fields), array(*field_keys))
        )
    )

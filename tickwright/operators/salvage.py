"""Lenient parsing to recover trades from frames that fail strict validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    is_variant_null,
    isnotnull,
    isnull,
    posexplode_outer,
    schema_of_variant,
    substring_index,
    to_json,
    try_subtract,
    when,
    zeroifnull,
)

from tickwright.functions.clock import from_epoch_millis
from tickwright.functions.evaluation import pushdown_barrier
from tickwright.functions.strict_json import (
    get_elements,
    matches_type,
    is_object,
    json_type,
    get_member,
    with_parsed_json,
)
from tickwright.schemas import TRADE_SCHEMA

_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?\z"


def salvage_trades(frames: DataFrame) -> DataFrame:
    """Parse each frame into one row per ``data`` element, or a single row if it has none.

    The frame type is ignored, and a single object is treated as a one-element array. Prices and
    volumes may be numeric strings, and fractional timestamps are rounded down. Elements that match
    the schema after coercion become trades; the rest get a ``reason`` and their text in ``lost``.
    """
    document = col("document")
    element = col("element")
    data = get_member(document, "data")
    elements = when(is_object(data), array(data)).otherwise(get_elements(data))
    exploded = with_parsed_json(
        frames.select("message_id", "payload"), "payload", "document"
    ).select(
        "message_id",
        when(zeroifnull(array_size(elements)) == 0, col("payload")).alias("payload"),
        is_object(document).alias("is_object"),
        posexplode_outer(elements).alias("index", "element"),
    )

    c, p, s, t, v = (get_member(element, key) for key in "cpstv")
    price = _parse_number(p)
    volume = _parse_number(v)
    millis = _floor_to_long(t)
    has_valid_types = matches_type(
        c, TRADE_SCHEMA["trade_conditions"].dataType
    ) & matches_type(s, TRADE_SCHEMA["symbol"].dataType)
    for value, coerced in ((p, price), (v, volume), (t, millis)):
        has_valid_types &= value.isNull() | is_variant_null(value) | coerced.isNotNull()
    reason = (
        when(~col("is_object"), "not_an_object")
        .when(isnull("index"), "no_elements")
        .when(~is_object(element), "element_not_an_object")
        .when(~has_valid_types, "wrong_type")
    )
    trade_time = from_epoch_millis(millis)
    fields = (
        c.try_cast("array<string>"),
        price,
        s.try_cast("string"),
        trade_time,
        volume,
    )
    trade_cols = (when(isnull("reason"), field) for field in fields)
    return exploded.withColumn("reason", pushdown_barrier(reason)).select(
        "message_id",
        (col("index") + 1).alias("element_position"),
        *(field.alias(name) for name, field in zip(TRADE_SCHEMA.names, trade_cols)),
        "reason",
        when(isnotnull("reason"), coalesce(to_json(element), "payload")).alias("lost"),
    )


def _parse_number(value: Column) -> Column:
    text = value.try_cast("string")
    is_numeric_string = (json_type(value) == "string") & text.rlike(
        _JSON_NUMBER_PATTERN
    )
    coerced = when(is_numeric_string, text.try_cast("double"))
    return when(json_type(value) == "number", value.try_cast("double")).otherwise(
        coerced
    )


def _floor_to_long(value: Column) -> Column:
    """Floor a number to a 64-bit integer, or null on overflow. Decimals are floored exactly."""
    text = value.try_cast("string")
    double = value.try_cast("double")
    negative_adjustment = text.rlike(r"^-.*\..*[1-9]").cast("long")
    decimal_floor = try_subtract(
        substring_index(text, ".", 1).try_cast("long"), negative_adjustment
    )
    double_floor = when((double >= -(2.0**63)) & (double < 2.0**63), F.floor(double))
    floor = when(schema_of_variant(value) == "DOUBLE", double_floor).otherwise(
        decimal_floor
    )
    return when(json_type(value) == "number", floor)

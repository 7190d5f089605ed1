"""Column mappings for reading tables with arbitrary schemas as trades."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import IntegralType, TimestampNTZType, TimestampType

from tickwright.functions.clock import (
    MILLISECOND,
    floor_time,
    from_epoch_millis,
    wall_clock_as_utc,
)
from tickwright.functions.strict_json import json_type, get_member, with_parsed_json
from tickwright.schemas import SchemaMismatchError


@dataclass(frozen=True)
class JsonNumber:
    """A top-level numeric field of a JSON string column; null if missing or not a number."""

    column: str
    key: str


@dataclass(frozen=True)
class TradeMapping:
    """The source column of each trade field.

    A timestamp without a time zone is read as UTC, and an integer time as epoch milliseconds.
    """

    symbol: str
    price: str | JsonNumber
    volume: str | JsonNumber
    time: str


def map_to_trades(df: DataFrame, mapping: TradeMapping) -> DataFrame:
    """Map each row to ``symbol``, ``price``, ``volume`` and a millisecond ``trade_timestamp``."""
    sources = vars(mapping)
    columns = {
        target: getattr(source, "column", source) for target, source in sources.items()
    }
    missing = sorted(set(columns.values()).difference(df.columns))
    if missing:
        raise SchemaMismatchError(
            f"the mapping names columns that do not exist: {missing}"
        )

    trades = df.select(
        *(df[column].alias(target) for target, column in columns.items())
    )
    for target, source in sources.items():
        if isinstance(source, JsonNumber):
            value = get_member(col("document"), source.key)
            number = when(json_type(value) == "number", value)
            trades = with_parsed_json(trades, target, "document").withColumn(
                target, number
            )

    match trades.schema["time"].dataType:
        case TimestampType():
            timestamp = col("time")
        case TimestampNTZType():
            timestamp = wall_clock_as_utc(col("time"))
        case IntegralType():
            timestamp = from_epoch_millis(col("time"))
        case unsupported_type:
            raise SchemaMismatchError(
                f"column {mapping.time} is {unsupported_type.simpleString()}, not a time"
            )
    return trades.select(
        col("symbol").cast("string"),
        col("price").cast("double"),
        col("volume").cast("double"),
        floor_time(timestamp, MILLISECOND).alias("trade_timestamp"),
    )

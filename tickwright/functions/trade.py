"""Column expressions over the trade detail schema."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)

from tickwright.functions.clock import HOUR, SECOND, to_micros, micros_between, utc_date

TRADE_ORDER = ("trade_timestamp", "uuid")
ARRIVAL_ORDER = ("ingest_timestamp", *TRADE_ORDER)

MAX_CLOCK_SKEW = 15 * SECOND
MAX_DELAY = 168 * HOUR


def is_finite(col_name: str) -> Column:
    """Check whether a number is neither infinite nor NaN, which Spark sorts above infinity."""
    return (col(col_name) > -math.inf) & (col(col_name) < math.inf)


def is_positive(col_name: str) -> Column:
    """Check whether a number is finite and positive, with predicates that push down to the scan."""
    return (col(col_name) > 0) & (col(col_name) < math.inf)


def has_plausible_time() -> Column:
    """Check whether a trade is at most ``MAX_CLOCK_SKEW`` ahead of ingestion or a week behind."""
    delay = micros_between("trade_timestamp", "ingest_timestamp")
    return delay.between(-to_micros(MAX_CLOCK_SKEW), to_micros(MAX_DELAY))


def notional() -> Column:
    """Return a trade's notional value in its quote asset."""
    return col("price") * col("volume")


def trade_date() -> Column:
    """Return the UTC date of a trade."""
    return utc_date("trade_timestamp").alias("trade_date")


def trade_order() -> Column:
    """Return the sort key for a symbol's trades: timestamp, with uuid as the tiebreaker."""
    return struct(*TRADE_ORDER)


def last_price(condition: Column | None = None) -> Column:
    """Aggregate to the latest trade's price, optionally among rows matching a condition."""
    return max_by(
        "price", trade_order() if condition is None else when(condition, trade_order())
    )


def sum_where(condition: Column, value: Column) -> Column:
    """Sum a value over the rows matching a condition, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, value)), lit(0))


def fingerprint() -> Column:
    """Return a deterministic content hash of a trade. Adding 0.0 normalizes -0.0 to 0.0."""
    content = struct(
        col("trade_conditions").alias("c"),
        (col("price") + 0.0).alias("p"),
        col("symbol").alias("s"),
        unix_micros("trade_timestamp").alias("t"),
        (col("volume") + 0.0).alias("v"),
    )
    return sha2(to_json(content, {"ignoreNullFields": "false"}), 256)

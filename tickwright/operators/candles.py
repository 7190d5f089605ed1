"""OHLC candles and closing prices.

Closes are partially aggregated to one row per symbol and interval before the first shuffle.
A symbol's row count is therefore bounded by the time range (525,600 minute closes per year)
regardless of its trade count, so window functions over closes need no skew handling.
"""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_utc_timestamp,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    when,
)

from tickwright.functions.clock import (
    MINUTE,
    floor_time,
    interval_index,
    interval_start,
    is_iana_zone,
    time_of_day,
    utc_date,
)
from tickwright.functions.evaluation import pushdown_barrier
from tickwright.functions.trade import (
    is_positive,
    last_price,
    notional,
    sum_where,
    trade_order,
)
from tickwright.operators.joins import lookup_join
from tickwright.operators.selection import (
    filter_valid_price,
    filter_valid_price_and_volume,
)

OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
CANDLE_BOUND_COLUMNS = ("opened_by", "closed_by")


def ohlc_aggs(sort_key: Column, price: Column | str = "price") -> list[Column]:
    """Return open, high, low and close aggregates. Null prices and sort keys are skipped."""
    aggs = (
        min_by(price, sort_key),
        F.max(price),
        F.min(price),
        max_by(price, sort_key),
    )
    return [agg.alias(name) for name, agg in zip(OHLC_COLUMNS, aggs)]


def candle_aggs(sort_key: Column) -> list[Column]:
    """Return OHLC, ``volume`` and ``trade_count`` aggregates over trades."""
    totals = (F.sum("volume").alias("volume"), count("*").alias("trade_count"))
    return [*ohlc_aggs(sort_key), *totals]


def candle_bound_aggs(open_key: Column | str, close_key: Column | str) -> list[Column]:
    """Return aggregates for a candle's first and last sort keys, used to merge in late trades."""
    return [
        agg.alias(name)
        for name, agg in zip(CANDLE_BOUND_COLUMNS, (F.min(open_key), F.max(close_key)))
    ]


def merged_ohlc_aggs(open_key: str, close_key: str) -> list[Column]:
    """Return OHLC aggregates for merging candles, given their open and close sort keys."""
    return [
        min_by("open_price", open_key).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", close_key).alias("close_price"),
    ]


def merged_candle_aggs(open_key: str, close_key: str) -> list[Column]:
    """Return OHLC, ``volume`` and ``trade_count`` aggregates for merging candles."""
    totals = (F.sum(name).alias(name) for name in ("volume", "trade_count"))
    return [*merged_ohlc_aggs(open_key, close_key), *totals]


def compute_closes(
    trades: DataFrame, width: timedelta, start: str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``close_price`` per symbol and traded interval; ``start`` names the time column."""
    aggs = {"close_price": last_price(), **extra_aggs}
    return (
        filter_valid_price(trades)
        # Each task sorts by the grouping keys, which is fastest with the timestamp first.
        .groupBy(floor_time("trade_timestamp", width).alias(start), "symbol")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .select("symbol", start, *aggs)
    )


def compute_minute_closes(trades: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return ``symbol``, ``minute_start`` and ``close_price`` for every minute with trades."""
    return compute_closes(trades, MINUTE, "minute_start", **extra_aggs)


def build_multi_resolution_candles(
    trades: DataFrame, bar_minutes: Sequence[int] = (5, 60, 1440)
) -> DataFrame:
    """Build candles with VWAP at several resolutions, rolled up from a common base resolution."""
    base_candles = (
        filter_valid_price_and_volume(trades)
        .groupBy(
            "symbol",
            floor_time("trade_timestamp", gcd(*bar_minutes) * MINUTE).alias("start"),
        )
        .agg(*candle_aggs(trade_order()), F.sum(notional()).alias("turnover"))
    )
    minute = interval_index("start", MINUTE)
    bar_start = interval_start(minute - pmod(minute, col("bar_minutes")), MINUTE)
    return (
        base_candles.withColumn("bar_minutes", explode(lit(list(bar_minutes))))
        .groupBy("symbol", "bar_minutes", bar_start.alias("bar_start"))
        .agg(
            *merged_candle_aggs("start", "start"),
            (F.sum("turnover") / F.sum("volume")).alias("vwap"),
        )
        .select(
            "symbol",
            "bar_minutes",
            "bar_start",
            *OHLC_COLUMNS,
            "volume",
            "vwap",
            "trade_count",
        )
    )


def forward_fill_closes(trades: DataFrame, max_age_minutes: int = 15) -> DataFrame:
    """Forward-fill the gaps between each symbol's minute closes for up to ``max_age_minutes``."""
    minute = interval_index("minute_start", MINUTE)
    age = col("age_minutes")
    next_traded_minute = lead(minute).over(
        Window.partitionBy("symbol").orderBy("minute_start")
    )
    gap_minutes = coalesce(next_traded_minute - minute - 1, lit(0))
    return (
        compute_minute_closes(trades, trade_count=count("*"))
        .withColumn("to_fill", least(gap_minutes, lit(max_age_minutes)).cast("int"))
        .withColumn("age_minutes", explode(sequence(lit(0), "to_fill")))
        .select(
            "symbol",
            interval_start(minute + age, MINUTE).alias("minute_start"),
            "close_price",
            age,
            when(age == 0, col("trade_count")).otherwise(0).alias("trade_count"),
        )
    )


def with_local_time(
    trades: DataFrame, instruments: DataFrame, *columns: str
) -> DataFrame:
    """Add ``local_time`` and the given instrument columns, dropping trades with no valid time zone.

    ``local_time`` is shifted so that, read as UTC, it shows the instrument's wall-clock time.
    """
    valid_instruments = instruments.filter(is_iana_zone(col("time_zone")))
    return lookup_join(
        trades, valid_instruments.select("symbol", "time_zone", *columns), ["symbol"]
    ).withColumn(
        "local_time",
        pushdown_barrier(from_utc_timestamp("trade_timestamp", col("time_zone"))),
    )


def build_session_candles(
    trades: DataFrame, instruments: DataFrame, condition_codes: DataFrame
) -> DataFrame:
    """Build official daily candles from local-session trades, applying condition code eligibility."""

    def is_eligible(flag_column: str) -> Column:
        excluded_codes = (
            condition_codes.filter(~col(flag_column))
            .select(collect_list("code"))
            .scalar()
        )
        return ~arrays_overlap("trade_conditions", excluded_codes).eqNullSafe(True)

    minute = time_of_day("local_time", MINUTE)
    sets_price = col("sets_price")
    adds_volume = col("adds_volume") & is_positive("volume")
    return (
        with_local_time(
            filter_valid_price(trades), instruments, "open_minute", "close_minute"
        )
        .filter((minute >= col("open_minute")) & (minute < col("close_minute")))
        .withColumns(
            {name: is_eligible(name) for name in ("sets_price", "adds_volume")}
        )
        .groupBy("symbol", utc_date("local_time").alias("session_date"))
        .agg(
            *ohlc_aggs(when(sets_price, trade_order()), when(sets_price, col("price"))),
            sum_where(adds_volume, col("volume")).alias("volume"),
            count("*").alias("trade_count"),
        )
    )

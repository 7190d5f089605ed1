"""Portfolio analytics: a strategy backtest, a market index and risk metrics.

All exclude trades with implausible timestamps and operate on bars, so the row count is bounded by
the time span.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dense_rank,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type

from tickwright.functions.clock import HOUR, MINUTE, floor_time, utc_date
from tickwright.functions.trade import has_plausible_time, notional, trade_order
from tickwright.operators.candles import compute_closes, compute_minute_closes
from tickwright.operators.joins import lookup_join
from tickwright.operators.percentiles import compute_distribution, median
from tickwright.operators.scan import Batches, scan_groups, split_by_key
from tickwright.operators.selection import filter_valid_price_and_volume
from tickwright.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from tickwright.storage.batch_table import materialize_with_size_stats

BASE_LEVEL = 100.0
DAILY_RISK_SCHEMA = build_schema(
    symbol=STRING,
    trade_date=DATE,
    history_count=LONG,
    value_at_risk=DOUBLE,
    expected_shortfall=DOUBLE,
    loss_count=LONG,
    breach_count=LONG,
)


def backtest_breakout_strategy(
    trades: DataFrame,
    entry_bars: int = 20,
    exit_bars: int = 10,
    cost_multiplier: float = 0.999,
) -> DataFrame:
    """Backtest a long-only breakout strategy on minute bars.

    Buy on a close above the previous ``entry_bars`` closes, and sell on one below the previous
    ``exit_bars`` closes. Orders fill at the next bar's open. The signals are mutually exclusive, so
    the position equals the latest signal and can be computed with windows instead of a loop.
    """
    bar_window = Window.partitionBy("symbol").orderBy("minute_start")
    close = col("close_price")
    in_position = col("holding")
    is_breakout = close > F.max(close).over(bar_window.rowsBetween(-entry_bars, -1))
    sell_signal = close < F.min(close).over(bar_window.rowsBetween(-exit_bars, -1))
    buy_signal = (row_number().over(bar_window) > entry_bars) & is_breakout
    bars = compute_minute_closes(
        trades.where(has_plausible_time()), price=min_by("price", trade_order())
    )
    growth = col("exit.price") / col("fill.price") * cost_multiplier
    return (
        bars.withColumn("signal", when(buy_signal, True).when(sell_signal, False))
        .withColumn("fill", lead(struct("minute_start", "price")).over(bar_window))
        .withColumn(
            "holding",
            last("signal", ignorenulls=True).over(bar_window).eqNullSafe(True),
        )
        .withColumn(
            "turns", in_position != lag(in_position, default=False).over(bar_window)
        )
        .where(col("turns") & isnotnull("fill"))
        .withColumn("exit", lead("fill").over(bar_window))
        .where(in_position)
        .select(
            "symbol",
            col("fill.minute_start").alias("entry_minute"),
            col("fill.price").alias("entry_price"),
            col("exit.minute_start").alias("exit_minute"),
            col("exit.price").alias("exit_price"),
            growth.alias("growth"),
            when(isnotnull("exit"), product(growth).over(bar_window)).alias("equity"),
        )
    )


def compute_turnover_weighted_index(
    trades: DataFrame, instruments: DataFrame, currency: str = "DLR"
) -> DataFrame:
    """Compute ``index_level`` and ``member_count`` per asset class for each hour with trades.

    A day's constituents are the symbols quoted in ``currency`` that traded on the class's previous
    trading day, weighted by that day's turnover. A symbol's mark is its hourly median price.
    """
    day_keys = ["asset_class", "day_no"]
    marks = materialize_with_size_stats(
        _compute_hourly_marks(trades, instruments.where(col("quote_asset") == currency))
    )
    date_window = Window.partitionBy("asset_class").orderBy(utc_date("hour_start"))
    hours = marks.select("asset_class", "hour_start").distinct()
    hours = materialize_with_size_stats(
        hours.withColumn("day_no", dense_rank().over(date_window))
    )
    constituents = (
        lookup_join(marks, hours, ["asset_class", "hour_start"])
        .groupBy("asset_class", (col("day_no") + 1).alias("day_no"), "symbol")
        .agg(
            F.sum("turnover").alias("weight"),
            max_by("mark", "hour_start").alias("last_mark"),
        )
    )
    intraday_window = Window.partitionBy("symbol", "day_no").orderBy("hour_start")
    mark = coalesce(last("mark", ignorenulls=True).over(intraday_window), "last_mark")
    changes = (
        lookup_join(constituents, hours, day_keys)
        .join(
            marks.select("symbol", "hour_start", "mark"),
            ["symbol", "hour_start"],
            "left",
        )
        .withColumn("weighted", col("weight") * (mark / col("last_mark")))
        .groupBy("asset_class", "hour_start")
        .agg(
            (F.sum("weighted") / F.sum("weight")).alias("change"),
            count("*").alias("members"),
        )
    )
    index_window = Window.partitionBy("asset_class").orderBy("hour_start")
    is_day_end = lead("day_no").over(index_window) > col("day_no")
    prior_growth = product("day_change").over(
        index_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    level = BASE_LEVEL * coalesce(prior_growth, lit(1.0)) * coalesce("change", lit(1.0))
    return (
        lookup_join(hours, changes, ["asset_class", "hour_start"], "left")
        .withColumn("day_change", when(is_day_end, col("change")))
        .withColumns({"index_level": level, "member_count": zeroifnull("members")})
        .select("asset_class", "hour_start", "index_level", "member_count")
    )


def _compute_hourly_marks(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each instrument's ``asset_class``, hourly median price (``mark``) and ``turnover``."""
    keys = ["symbol", "hour_start"]
    valid_trades = filter_valid_price_and_volume(trades).where(has_plausible_time())
    valid_trades = valid_trades.withColumn(
        "hour_start", floor_time("trade_timestamp", HOUR)
    )
    grouped_prices = compute_distribution(
        valid_trades, keys, "price", turnover=F.sum(notional())
    ).groupBy(*keys)
    marks = grouped_prices.agg(
        median("price").alias("mark"), F.sum("turnover").alias("turnover")
    )
    return lookup_join(marks, instruments.select("symbol", "asset_class"), ["symbol"])


def compute_daily_value_at_risk(trades: DataFrame, tail_divisor: int = 20) -> DataFrame:
    """Compute historical VaR per symbol and day from the five-minute losses of all prior days.

    The tail is the worst ``1 / tail_divisor`` of those losses. ``value_at_risk`` is its minimum,
    ``expected_shortfall`` its mean, and ``breach_count`` the number of the day's losses above VaR.
    Days with fewer than ``tail_divisor`` prior losses are omitted.
    """

    def compute_symbol_risk(batches: Batches) -> Batches:
        series = pa.concat_batches(list(batches))
        losses = series["loss"].to_numpy()
        history_count = 0
        rows = []
        for key, day_batch in split_by_key(series, ["symbol", "trade_date"]):
            if history_count >= tail_divisor:
                tail_start = history_count - math.ceil(history_count / tail_divisor)
                tail_losses = np.partition(losses[:history_count], tail_start)[
                    tail_start:
                ]
                breach_count = np.count_nonzero(
                    day_batch["loss"].to_numpy() > tail_losses[0]
                )
                rows.append(
                    (
                        *key,
                        history_count,
                        tail_losses[0],
                        tail_losses.mean(),
                        len(day_batch),
                        breach_count,
                    )
                )
            history_count += len(day_batch)
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, to_arrow_type(DAILY_RISK_SCHEMA))
        )

    day_window = Window.partitionBy("symbol", "trade_date").orderBy("start")
    losses_df = (
        compute_closes(trades.where(has_plausible_time()), 5 * MINUTE, "start")
        .withColumn("trade_date", utc_date("start"))
        .withColumn(
            "loss", 1 - col("close_price") / lag("close_price").over(day_window)
        )
        .where(isnotnull("loss"))
    )
    return scan_groups(
        losses_df,
        ["symbol"],
        ["start"],
        compute_symbol_risk,
        DAILY_RISK_SCHEMA,
        ["trade_date", "loss"],
    )

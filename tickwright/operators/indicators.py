"""Technical indicators over closing prices. Intervals without trades are skipped, not filled."""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    log,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    unix_micros,
    when,
)

from tickwright.functions.clock import MINUTE, utc_date
from tickwright.operators.candles import compute_closes, compute_minute_closes
from tickwright.operators.scan import Batches, scan_groups, with_columns
from tickwright.schemas import DOUBLE, build_schema


def _bar_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("minute_start")


def _apply_per_symbol(
    trades: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    *output_cols: str,
) -> DataFrame:
    """Apply ``transform`` to each symbol's minute closes as one batch, bounded by the time span."""

    def process_group(batches: Batches) -> Batches:
        yield transform(pa.concat_batches(list(batches)))

    bars = compute_minute_closes(trades)
    schema = build_schema(bars.schema, **dict.fromkeys(output_cols, DOUBLE))
    return scan_groups(bars, ["symbol"], ["minute_start"], process_group, schema)


def compute_daily_volatility(trades: DataFrame) -> DataFrame:
    """Compute realized volatility per UTC day from five-minute log returns, not annualized."""
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("start")
    log_return = col("move")
    return (
        compute_closes(trades, 5 * MINUTE, "start")
        .withColumn("trade_date", utc_date("start"))
        .withColumn(
            "move", log(col("close_price") / lag("close_price").over(day_window))
        )
        .where(log_return.isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(trades: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery minutes.

    Ties between peaks or drawdowns resolve to the earliest.
    """
    minute = col("minute_start")
    close = col("close_price")
    tiebreaker = (-unix_micros(minute)).alias("earliness")
    peak = F.max(struct(close, tiebreaker, minute)).over(_bar_window())
    depth = (1 - close / col("peak.close_price")).alias("depth")
    drawdown = struct(depth, tiebreaker, minute, "peak")
    has_recovered = (minute > col("worst.minute_start")) & (
        close >= col("worst.peak.close_price")
    )
    has_drawdown = col("worst.depth") > 0
    return (
        compute_minute_closes(trades)
        .withColumn("peak", peak)
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("symbol")))
        .groupBy("symbol")
        .agg(
            F.max("worst.depth").alias("max_drawdown"),
            F.max(when(has_drawdown, col("worst.peak.minute_start"))).alias(
                "peak_minute"
            ),
            F.max(when(has_drawdown, col("worst.minute_start"))).alias("trough_minute"),
            F.min(when(has_drawdown & has_recovered, minute)).alias("recovery_minute"),
        )
    )


def compute_bollinger_bands(
    trades: DataFrame, period: int = 20, num_std: float = 2.0
) -> DataFrame:
    """Compute a moving average of minute closes, with bands at ``num_std`` population stddevs."""
    rolling_window = _bar_window().rowsBetween(1 - period, Window.currentRow)
    middle = avg("close_price").over(rolling_window)
    width = num_std * stddev_pop("close_price").over(rolling_window)
    bands = {
        "middle_band": middle,
        "upper_band": middle + width,
        "lower_band": middle - width,
    }
    return (
        compute_minute_closes(trades)
        .withColumns({**bands, "bar_no": row_number().over(_bar_window())})
        .where(col("bar_no") >= period)
        .drop("bar_no")
    )


def _exponential_moving_average(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA with smoothing factor ``alpha``, seeded with the first value.

    The recurrence is evaluated one bar at a time. A vectorized routine rounds differently, which
    is noticeable in the small difference between two EMAs near a crossover.
    """
    ema_values = accumulate(
        values.tolist(), lambda ema, value: ema + alpha * (value - ema)
    )
    return np.fromiter(ema_values, float)


def compute_macd(
    trades: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, MACD line and signal line from minute closes."""
    output_cols = (f"ema_{fast}", f"ema_{slow}", "macd", "signal_line")

    def add_macd_columns(bars: pa.RecordBatch) -> pa.RecordBatch:
        prices = bars["close_price"].to_numpy()
        fast_ema, slow_ema = (
            _exponential_moving_average(prices, 2 / (span + 1)) for span in (fast, slow)
        )
        macd = fast_ema - slow_ema
        output_values = (
            fast_ema,
            slow_ema,
            macd,
            _exponential_moving_average(macd, 2 / (signal + 1)),
        )
        return with_columns(bars, **dict(zip(output_cols, output_values)))

    return _apply_per_symbol(trades, add_macd_columns, *output_cols)


def compute_rsi(trades: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index of minute closes, after ``period`` warm-up bars."""

    def apply_wilder_smoothing(values: np.ndarray) -> np.ndarray:
        seeded = pd.Series(np.append(values[:period].sum() / period, values[period:]))
        return seeded.ewm(alpha=1 / period, adjust=False).mean().to_numpy()

    def add_rsi_column(bars: pa.RecordBatch) -> pa.RecordBatch:
        changes = np.diff(bars["close_price"].to_numpy())
        output_bars = bars.slice(period)
        gain = apply_wilder_smoothing(changes.clip(min=0))
        loss = apply_wilder_smoothing((-changes).clip(min=0))
        gain_ratio = np.divide(
            gain, gain + loss, out=np.full(len(gain), 0.5), where=gain + loss > 0
        )
        return with_columns(output_bars, rsi=100 * gain_ratio[: len(output_bars)])

    return _apply_per_symbol(trades, add_rsi_column, "rsi")

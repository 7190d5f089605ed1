"""Mean notional (price times volume) per timestamp, per window and over a trailing span."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    timestamp_millis,
    try_divide,
    when,
    zeroifnull,
)

from tickwright.functions.clock import SECOND, format_interval, to_micros
from tickwright.functions.trade import is_finite, notional
from tickwright.operators.instants import apply_per_instant
from tickwright.operators.ordered import SlicedSeries
from tickwright.operators.selection import (
    select_trade_columns,
    filter_with_symbol_and_time,
)
from tickwright.schemas import SUMMARY_SCHEMA

SUMMARY_KEY = ("symbol", "trade_timestamp")
RECENT_SPAN = 15 * SECOND


def summarize(
    trades: DataFrame, lateness: timedelta | None = None, **measures: Column
) -> DataFrame:
    """Compute the unweighted mean notional per symbol and timestamp, plus any extra aggregates.

    Null keys are grouped like any other value, and trades with a null timestamp are never late.
    Supports batch and streaming input.
    """
    aggregates = {"price_volume_multiply": avg(notional()), **measures}
    keys = list(SUMMARY_KEY)
    if lateness is not None:
        # The watermark starts at the epoch, so clamp earlier times to avoid dropping them as late.
        time = col("trade_timestamp")
        earliest = timestamp_millis(lit(1))
        trades = trades.withColumn(
            "event_time", when(time < earliest, earliest).otherwise(time)
        )
        trades = trades.withWatermark("event_time", format_interval(lateness))
        keys.append("event_time")
    groups = trades.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return groups.drop("event_time")


def _with_finite_notional(trades: DataFrame) -> DataFrame:
    with_notional = trades.withColumn("notional", notional())
    return with_notional.withColumn(
        "notional", when(is_finite("notional"), col("notional"))
    )


def compute_windowed_mean(
    trades: DataFrame, duration: timedelta = RECENT_SPAN, slide: timedelta | None = None
) -> DataFrame:
    """Compute the mean finite notional per symbol in windows that start every ``slide``.

    Uses tumbling windows if no slide is given. ``valued_trades`` counts the trades included in the
    mean. Supports batch and streaming input.
    """
    window = F.window(
        "trade_timestamp", format_interval(duration), format_interval(slide or duration)
    )
    measures = {
        "trade_count": count("*"),
        "mean_notional": avg("notional"),
        "valued_trades": count("notional"),
    }
    return (
        _with_finite_notional(trades)
        .groupBy("symbol", window)
        .agg(*(value.alias(name) for name, value in measures.items()))
        .select("symbol", col("window.start").alias("window_start"), *measures)
    )


def merged_windowed_mean_aggs() -> list[Column]:
    """Return aggregates merging a window's ``compute_windowed_mean`` rows over disjoint trades."""
    total = F.sum(col("mean_notional") * col("valued_trades"))
    return [
        F.sum("trade_count").alias("trade_count"),
        try_divide(total, F.sum("valued_trades")).alias("mean_notional"),
        F.sum("valued_trades").alias("valued_trades"),
    ]


def compute_trailing_mean(
    trades: DataFrame, span: timedelta = RECENT_SPAN
) -> DataFrame:
    """Compute the trailing trade count and mean finite notional per symbol at each trade.

    Time is split into blocks of length ``span``, so a trailing window is a prefix of the current
    block plus a suffix of the previous one. Both are running sums within a block. This takes linear
    time, unlike a sliding frame, and avoids subtraction, so an outlier cannot degrade the precision
    of later means.
    """
    measures = {
        "trades": lit(1),
        "values": isnotnull("notional").cast("int"),
        "total": zeroifnull("notional"),
    }

    def compute_span_totals(series: SlicedSeries) -> DataFrame:
        is_current_block = col("blocks_ahead") == 0
        replicated = series.rows.withColumn(
            "blocks_ahead", explode(lit([0, 1]))
        ).withColumns(
            {
                "block": col("block") + col("blocks_ahead"),
                "phase": pmod("micros", lit(to_micros(span))),
            }
        )
        block_window = Window.partitionBy("block", *series.slice_key)
        ascending = block_window.orderBy("phase")
        descending = block_window.orderBy(desc("phase"))

        def sum_over_span(name: str) -> Column:
            prefix_sum = F.sum(when(is_current_block, col(name)).otherwise(0))
            suffix_sum = F.sum(when(is_current_block, 0).otherwise(col(name)))
            return prefix_sum.over(ascending) + suffix_sum.over(descending)

        totals = replicated.withColumns(
            {f"span_{name}": sum_over_span(name) for name in measures}
        )
        return totals.filter(is_current_block).drop("blocks_ahead", "phase")

    span_totals = apply_per_instant(
        select_trade_columns(
            _with_finite_notional(filter_with_symbol_and_time(trades)).withColumns(
                measures
            ),
            *measures,
        ),
        compute_span_totals,
        merged={name: F.sum(name) for name in measures},
        reach=-span,
    )
    mean = try_divide("span_total", "span_values")
    return select_trade_columns(
        span_totals,
        col("span_trades").alias("trade_count"),
        mean.alias("mean_notional"),
    )


def _revision_order() -> Column:
    return struct("ingest_timestamp", "uuid")


def get_latest_revisions(summary_log: DataFrame, **measures: Column) -> DataFrame:
    """Return the latest row per group of an append-only summary table, plus extra aggregates."""
    value_columns = [
        name for name in summary_log.columns if name not in (*SUMMARY_KEY, *measures)
    ]
    latest = max_by(struct(*value_columns), _revision_order())
    return (
        summary_log.groupBy("trade_timestamp", "symbol")
        .agg(
            latest.alias("newest"),
            *(value.alias(name) for name, value in measures.items()),
        )
        .select(*SUMMARY_KEY, "newest.*", *measures)
    )


def summarize_revisions(summary_log: DataFrame) -> DataFrame:
    """Return each group's latest row, first mean and number of distinct ingest timestamps."""
    return get_latest_revisions(
        summary_log.select(*SUMMARY_SCHEMA.names),
        first_mean=min_by("price_volume_multiply", _revision_order()),
        revision_count=count_distinct("ingest_timestamp"),
    )

"""Per-symbol price analytics: VWAP, TWAP, markouts, outlier detection and order flow."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    nullifzero,
    row_number,
    shiftright,
    signum,
    sort_array,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tickwright.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    interval_index,
    to_micros,
    micros_between,
    shift_time,
)
from tickwright.functions.evaluation import pushdown_barrier
from tickwright.functions.trade import TRADE_ORDER, notional, sum_where
from tickwright.operators.instants import INSTANT_KEY, apply_per_instant
from tickwright.operators.ordered import SlicedSeries, running_max, running_sum
from tickwright.operators.selection import (
    select_trade_columns,
    order_by_trade_time,
    filter_valid_price,
    filter_valid_price_and_volume,
)


def compute_intraday_vwap(trades: DataFrame) -> DataFrame:
    """Return each trade with its symbol's cumulative volume and VWAP for the UTC day."""

    def add_running_totals(series: SlicedSeries) -> DataFrame:
        return series.running(
            day_volume=running_sum(col("volume")),
            day_turnover=running_sum(col("turnover")),
        ).rows

    day = interval_index("trade_timestamp", DAY).alias("day")
    totals = apply_per_instant(
        select_trade_columns(
            filter_valid_price_and_volume(trades),
            "price",
            "volume",
            notional().alias("turnover"),
            day,
        ),
        add_running_totals,
        merged={name: F.sum(name) for name in ("volume", "turnover")},
        keys=["symbol", "day"],
    )
    vwap = col("day_turnover") / col("day_volume")
    return select_trade_columns(totals, "price", "day_volume", vwap.alias("vwap"))


def compute_hourly_twap(trades: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol for each hour with trades.

    Each hour is first weighted from its first trade onwards. The interval before that trade is
    then filled with the closing price of the symbol's previous traded hour, if there is one.
    """
    trade_time = col("trade_timestamp")
    hour_window = Window.partitionBy("hour_start", "symbol").orderBy(trade_time)
    valid_until = coalesce(
        lead(trade_time).over(hour_window), shift_time("hour_start", HOUR)
    )
    hourly_totals = (
        filter_valid_price(trades)
        .groupBy(trade_time, "symbol")
        .agg(max_by("price", "uuid").alias("price"))
        .withColumn("hour_start", floor_time(trade_time, HOUR))
        .withColumn("duration", micros_between(trade_time, valid_until))
        .groupBy("symbol", "hour_start")
        .agg(
            F.sum(col("price") * col("duration")).alias("area"),
            F.sum("duration").alias("duration"),
            max_by("price", trade_time).alias("close_price"),
        )
    )
    previous_close = lag("close_price").over(
        Window.partitionBy("symbol").orderBy("hour_start")
    )
    gap_micros = when(previous_close.isNull(), 0).otherwise(
        to_micros(HOUR) - col("duration")
    )
    covered_micros = col("duration") + gap_micros
    return hourly_totals.select(
        "symbol",
        "hour_start",
        (
            (col("area") + zeroifnull(previous_close) * gap_micros) / covered_micros
        ).alias("twap"),
        (covered_micros / to_micros(SECOND)).alias("covered_seconds"),
    )


def compute_markouts(
    trades: DataFrame, horizons_seconds: Sequence[int] = (1, 15, 60)
) -> DataFrame:
    """Return each trade with its symbol's preceding price and the as-of price at each horizon."""
    horizons = {f"price_{seconds}s": seconds * SECOND for seconds in horizons_seconds}
    quote = struct("micros", "uuid", "price")

    def add_asof_quotes(series: SlicedSeries) -> DataFrame:
        # Each window frame expands from the start of its slice, so it is evaluated in one pass.
        windows = {
            name: series.window().rangeBetween(
                Window.unboundedPreceding, to_micros(horizon)
            )
            for name, horizon in horizons.items()
        }
        with_previous = series.below(
            price_before=running_max(when(col("is_own"), quote))
        )
        return with_previous.rows.withColumns(
            {name: F.max(quote).over(windows[name]) for name in windows}
        )

    trades_with_quotes = apply_per_instant(
        select_trade_columns(filter_valid_price(trades), "price"),
        add_asof_quotes,
        merged={"price": max_by("price", "uuid"), "uuid": F.max("uuid")},
        reach=max(horizons.values()),
    )
    prices = (col(name)["price"].alias(name) for name in ("price_before", *horizons))
    return select_trade_columns(trades_with_quotes, "price", *prices)


def find_bad_ticks(
    trades: DataFrame,
    window_radius: int = 5,
    max_distance: timedelta = 30 * MINUTE,
    min_neighbours: int = 3,
    tolerance: float = 0.03,
) -> DataFrame:
    """Return price outliers against the median of up to ``window_radius`` trades on either side."""
    offsets = [
        offset for offset in range(-window_radius, window_radius + 1) if offset != 0
    ]

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        return {
            "times": array(
                *(lead("micros", offset).over(window) for offset in offsets)
            ),
            "prices": array(
                *(lead("price", offset).over(window) for offset in offsets)
            ),
        }

    indices = range(len(offsets))
    distances = (F.abs(get("times", i) - col("micros")) for i in indices)
    neighbour_prices = [
        when(distance <= to_micros(max_distance), get("prices", i))
        for i, distance in enumerate(distances)
    ]
    count = col("neighbour_count")
    middle_prices = [get("descending", shiftright(n, 1)) for n in (count - 1, count)]

    def exceeds_tolerance(reference_price: Column) -> Column:
        return F.abs(col("price") / reference_price - 1) > tolerance

    series = order_by_trade_time(
        select_trade_columns(filter_valid_price(trades), "price")
    )
    return (
        series.with_rows(
            series.rows.withColumn("micros", unix_micros("trade_timestamp"))
        )
        .nearby(window_radius, collect_neighbours)
        # The median lies between the min and max, so this rules out most trades without a sort.
        .filter(
            exceeds_tolerance(array_min("prices"))
            | exceeds_tolerance(array_max("prices"))
        )
        .withColumn(
            "descending",
            pushdown_barrier(sort_array(array(*neighbour_prices), asc=False)),
        )
        .withColumn("neighbour_count", array_size(array_compact("descending")))
        .withColumn("median_price", sum(middle_prices) / 2)
        .filter((count >= min_neighbours) & exceeds_tolerance(col("median_price")))
        .select("uuid", *INSTANT_KEY, "price", "median_price", count)
    )


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Compute buy and sell trade counts and volumes per symbol and hour using the tick rule.

    An uptick is a buy, a downtick is a sell, and an unchanged price keeps the previous side. Each
    segment (one hour within one slice) is aggregated independently. Its opening trades, up to the
    first price change, are then classified using the aggregates of the preceding segments.
    """
    counted = select_trade_columns(
        filter_valid_price_and_volume(trades), "price", "volume", lit(1).alias("trades")
    )
    series = SlicedSeries.by_size(
        counted, ["symbol"], TRADE_ORDER, fold=_merge_duplicates
    )
    segment_key = ["hour_start", *series.slice_key]
    segment_window = Window.partitionBy(*segment_key).orderBy(*TRADE_ORDER)
    running_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    side = col("side")
    measures = ("trades", "volume")
    side_conditions = {"buy": side > 0, "sell": side < 0, "opening": side.isNull()}
    segments = (
        series.rows.withColumn("hour_start", floor_time("trade_timestamp", HOUR))
        .withColumn(
            "tick", _tick_direction(lag("price").over(segment_window), col("price"))
        )
        .withColumn("place", row_number().over(segment_window))
        .withColumn("side", last("tick", ignorenulls=True).over(running_window))
        .groupBy(*segment_key)
        .agg(
            min_by("price", "place").alias("first_price"),
            max_by("price", "place").alias("last_price"),
            max_by(side, "place").alias("last_side"),
            *(
                sum_where(condition, col(measure)).alias(f"{name}_{measure}")
                for name, condition in side_conditions.items()
                for measure in measures
            ),
        )
    )

    def sum_for_side(name: str, measure: str) -> Column:
        opening_total = sum_where(side_conditions[name], col(f"opening_{measure}"))
        return (F.sum(f"{name}_{measure}") + opening_total).alias(f"{name}_{measure}")

    symbol_window = Window.partitionBy("symbol").orderBy(*segment_key)
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_side = last(coalesce("last_side", "tick"), ignorenulls=True).over(
        preceding_window
    )
    return (
        segments.withColumn(
            "tick",
            _tick_direction(lag("last_price").over(symbol_window), col("first_price")),
        )
        .withColumn("side", coalesce("tick", previous_side))
        .groupBy("symbol", "hour_start")
        .agg(
            *(
                sum_for_side(name, measure)
                for measure in measures
                for name in ("buy", "sell")
            ),
            sum_where(side.isNull(), col("opening_volume")).alias("unsided_volume"),
        )
    )


def _tick_direction(previous_price: Column, price: Column) -> Column:
    """Return 1 for an uptick, -1 for a downtick, and null otherwise."""
    return nullifzero(signum(price - previous_price))


def _merge_duplicates(counted: DataFrame) -> DataFrame:
    return counted.groupBy("uuid", *INSTANT_KEY, "price").agg(
        F.sum("volume").alias("volume"), F.sum("trades").alias("trades")
    )

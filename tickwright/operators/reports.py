"""Market reports for dashboards.

Rankings filter on ``row_number``, which Spark turns into a top-k in each map task, so only the
top-ranked rows of a large group are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    floor,
    grouping_id,
    isnotnull,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickwright.functions.clock import DAY, HOUR, shift_time, time_of_day, utc_weekday
from tickwright.functions.trade import last_price, notional, trade_date, trade_order
from tickwright.operators.candles import ohlc_aggs, with_local_time
from tickwright.operators.joins import max_subquery, lookup_join
from tickwright.operators.selection import (
    deduplicate_by_uuid,
    filter_with_symbol_and_time,
    filter_valid_price,
    filter_valid_price_and_volume,
)
from tickwright.storage.batch_table import materialize_with_size_stats

SYMBOL_DAY_KEY = ("symbol", "trade_date")


def build_price_board(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each instrument's last price and 24-hour statistics as of the latest ingest time."""
    trade_time = col("trade_timestamp")
    price = col("price")
    is_recent = col("recent")
    as_of = max_subquery(trades, "ingest_timestamp")
    symbol_stats = (
        filter_valid_price(trades)
        .filter(trade_time <= as_of)
        .withColumn("recent", trade_time > shift_time(as_of, -DAY))
        .groupBy("symbol")
        .agg(
            last_price().alias("last_price"),
            F.max(trade_time).alias("last_trade_at"),
            last_price(~is_recent).alias("previous_price"),
            (last_price() / last_price(~is_recent) - 1).alias("price_change"),
            F.max(when(is_recent, price)).alias("high_price"),
            F.min(when(is_recent, price)).alias("low_price"),
            count_if(is_recent).alias("trade_count"),
        )
    )
    board = instruments.select("symbol", "asset_class").join(
        symbol_stats, "symbol", "left"
    )
    return board.fillna({"trade_count": 0})


def find_top_movers(
    trades: DataFrame, instruments: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top gainers and losers by open-to-close change per UTC day and asset class."""
    change = col("price_change")
    partition_cols = ("trade_date", "asset_class", "direction")
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        filter_valid_price(trades)
        .groupBy("symbol", trade_date())
        .agg(*ohlc_aggs(trade_order()))
        .join(instruments.select("symbol", "asset_class"), "symbol")
        .withColumn("price_change", col("close_price") / col("open_price") - 1)
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(*partition_cols, "place", "symbol", "open_price", "close_price", change)
    )


def find_top_trades(trades: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top trades by notional per symbol and UTC day, with their share of turnover."""
    notionals = deduplicate_by_uuid(
        filter_valid_price_and_volume(trades), "price", "volume"
    ).select(
        "symbol", trade_date(), "uuid", "trade_timestamp", notional().alias("notional")
    )
    rank_window = Window.partitionBy(*SYMBOL_DAY_KEY).orderBy(
        desc("notional"), "trade_timestamp", "uuid"
    )
    ranked = notionals.withColumn("place", row_number().over(rank_window))
    daily_turnover = notionals.groupBy(*SYMBOL_DAY_KEY).agg(
        F.sum("notional").alias("turnover")
    )
    return lookup_join(
        ranked.filter(col("place") <= top_n), daily_turnover, SYMBOL_DAY_KEY
    ).select(
        *SYMBOL_DAY_KEY,
        "place",
        "uuid",
        "trade_timestamp",
        "notional",
        try_divide("notional", "turnover").alias("day_share"),
    )


def build_turnover_rollup(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Roll up turnover by quote asset, day, venue and symbol, with shares of the parent total."""
    levels = ["quote_asset", "trade_date", "venue", "symbol"]
    instrument_dims = instruments.filter(isnotnull("quote_asset")).select(
        "symbol", "quote_asset", "venue"
    )
    daily_totals = (
        filter_valid_price_and_volume(trades)
        .groupBy("symbol", trade_date())
        .agg(count("*").alias("trade_count"), F.sum(notional()).alias("turnover"))
        .join(instrument_dims, "symbol")
    )
    rollup = daily_totals.groupingSets(
        [levels[:n] for n in range(1, len(levels) + 1)], *levels
    ).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        F.sum("trade_count").alias("trade_count"),
        F.sum("turnover").alias("turnover"),
    )
    depth = col("depth")
    parent_key = [
        when(depth > level, col(name))
        for level, name in enumerate(levels[:-1], start=1)
    ]
    share = try_divide(
        "turnover", F.sum("turnover").over(Window.partitionBy(depth, *parent_key))
    )
    return rollup.select(
        depth,
        *levels,
        "trade_count",
        "turnover",
        when(depth > 1, share).alias("parent_share"),
    )


def build_weekly_heatmap(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count trades and symbols per venue for all 168 hours of the week, in local time."""
    cell_key = ("local_weekday", "local_hour")
    counts = (
        with_local_time(filter_with_symbol_and_time(trades), instruments, "venue")
        .groupBy(
            "venue",
            utc_weekday("local_time").alias("local_weekday"),
            time_of_day("local_time", HOUR).alias("local_hour"),
        )
        .agg(count("*").alias("trades"), count_distinct("symbol").alias("symbols"))
    )
    entries = collect_list(struct(struct(*cell_key), struct("trades", "symbols")))
    cell_counts = col("week")[struct(*cell_key)]
    return (
        counts.groupBy("venue")
        .agg(map_from_entries(entries).alias("week"), F.sum("trades").alias("total"))
        .withColumn("local_weekday", explode(sequence(lit(1), lit(7))))
        .withColumn("local_hour", explode(sequence(lit(0), lit(23))))
        .select(
            "venue",
            *cell_key,
            zeroifnull(cell_counts["trades"]).alias("trade_count"),
            zeroifnull(cell_counts["symbols"]).alias("symbol_count"),
            (zeroifnull(cell_counts["trades"]) / col("total")).alias("venue_share"),
        )
    )


def compute_volume_by_price(trades: DataFrame, bins: int = 20) -> DataFrame:
    """Sum volume per symbol and UTC day in equal-width price bins from the day's low to high."""
    trades = filter_valid_price_and_volume(trades).select(
        "symbol", trade_date(), "price", "volume"
    )
    price_ranges = trades.groupBy(*SYMBOL_DAY_KEY).agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    low = col("low")
    span = col("high") - col("low")
    scaled_price = zeroifnull(try_divide(col("price") - low, span))
    price_bin = least(floor(scaled_price * bins), lit(bins - 1)).cast("int")
    day_volume = F.sum("volume").over(Window.partitionBy(*SYMBOL_DAY_KEY))
    return (
        lookup_join(trades, materialize_with_size_stats(price_ranges), SYMBOL_DAY_KEY)
        .withColumn("price_bin", price_bin)
        .groupBy(*SYMBOL_DAY_KEY, "price_bin")
        .agg(
            F.min(low + col("price_bin") * span / bins).alias("bin_low"),
            count("*").alias("trade_count"),
            F.sum("volume").alias("volume"),
        )
        .withColumn("volume_share", col("volume") / day_volume)
    )

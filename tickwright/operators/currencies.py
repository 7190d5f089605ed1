"""Cross-venue spreads, triangular arbitrage gaps and currency conversion."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    min_by,
    nullif,
    stack,
    struct,
    when,
)

from tickwright.functions.clock import DAY, MINUTE, floor_time, shift_time
from tickwright.functions.trade import TRADE_ORDER, last_price, notional, trade_date
from tickwright.operators.asof import asof_join
from tickwright.operators.candles import compute_closes
from tickwright.operators.joins import lookup_join
from tickwright.operators.selection import (
    select_trade_columns,
    filter_valid_price,
    filter_valid_price_and_volume,
)
from tickwright.storage.location import materialize

REPORTING_CURRENCY = "DLR"
PAIR_COLUMNS = ("base_asset", "quote_asset")


def compute_venue_spreads(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compare an asset pair's lowest and highest close in each minute it trades on several venues."""
    listings = instruments.select("symbol", "venue", *PAIR_COLUMNS).dropna()
    close = col("close_price")
    return (
        lookup_join(filter_valid_price(trades), listings, ["symbol"])
        .groupBy(
            *PAIR_COLUMNS,
            floor_time("trade_timestamp", MINUTE).alias("minute_start"),
            "venue",
        )
        .agg(last_price().alias("close_price"))
        .groupBy(*PAIR_COLUMNS, "minute_start")
        .agg(
            F.count("*").cast("int").alias("venue_count"),
            F.min(close).alias("low_price"),
            min_by("venue", struct(close, "venue")).alias("low_venue"),
            F.max(close).alias("high_price"),
            min_by("venue", struct(-close, "venue")).alias("high_venue"),
            ((F.max(close) / F.min(close) - 1) * 10_000).alias("spread_bps"),
        )
        .filter(col("venue_count") > 1)
    )


def _filter_valid_pairs(instruments: DataFrame) -> DataFrame:
    """Return the instruments whose base and quote assets are non-null and different."""
    has_distinct_assets = col("base_asset") != col("quote_asset")
    return instruments.filter(has_distinct_assets).select(
        "symbol", "venue", *PAIR_COLUMNS
    )


def compute_triangular_arbitrage_gaps(
    trades: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compare A/C with A/B times B/C on one venue, in five-minute intervals where all three trade.

    Triangles are found first by self-joining the instruments on base asset. This limits fan-out:
    an asset is listed against few quotes, whereas many instruments share a quote currency.
    """
    pairs = _filter_valid_pairs(instruments)
    triangles = (
        pairs.toDF("first_symbol", "venue", "a", "b")
        .join(pairs.toDF("direct_symbol", "venue", "a", "c"), ["venue", "a"])
        .join(pairs.toDF("second_symbol", "venue", "b", "c"), ["venue", "b", "c"])
    )
    leg_columns = ("first_symbol", "second_symbol", "direct_symbol")
    legs = triangles.select(
        "venue", *leg_columns, explode(array(*leg_columns)).alias("symbol")
    )
    first_price, second_price, direct_price = (
        F.max(when(col("symbol") == col(leg), col("close_price")))
        for leg in leg_columns
    )
    return (
        lookup_join(
            compute_closes(trades, 5 * MINUTE, "interval_start"), legs, ["symbol"]
        )
        .groupBy("venue", *leg_columns, "interval_start")
        .agg(
            (first_price * second_price).alias("implied_price"),
            direct_price.alias("direct_price"),
            (first_price * second_price / direct_price).alias("price_ratio"),
        )
        .filter(isnotnull("price_ratio"))
    )


def convert_notionals(
    trades: DataFrame, instruments: DataFrame, currency: str = REPORTING_CURRENCY
) -> DataFrame:
    """Convert each trade's notional to ``currency`` at the as-of direct rate, up to 24 hours old."""
    base = col("base_asset")
    quote = col("quote_asset")
    quote_assets = instruments.select("symbol", quote).dropna()
    direct_pairs = (
        _filter_valid_pairs(instruments)
        .filter((base == currency) | (quote == currency))
        .select(
            "symbol", coalesce(nullif(quote, lit(currency)), base), quote == currency
        )
        .toDF("symbol", "quote_asset", "is_direct")
    )
    # Only the few quote assets need a rate, so most trades against the currency can be skipped.
    rate_pairs = direct_pairs.join(
        quote_assets.select(quote).distinct(), "quote_asset", "semi"
    )
    rate = when(col("is_direct"), col("price")).otherwise(1 / col("price"))
    rate_with_expiry = struct(
        rate.alias("rate"), shift_time("trade_timestamp", DAY).alias("expiry")
    )
    fx_rates = lookup_join(filter_valid_price(trades), rate_pairs, ["symbol"]).select(
        quote, *TRADE_ORDER, rate_with_expiry.alias("fix")
    )

    notionals = lookup_join(
        select_trade_columns(
            filter_valid_price_and_volume(trades), notional().alias("notional")
        ),
        quote_assets,
        ["symbol"],
    )
    domestic_trades = (
        notionals.filter(quote == currency).drop("trade_timestamp").distinct()
    )
    foreign_trades = asof_join(
        notionals.filter(quote != currency),
        fx_rates,
        ["quote_asset"],
        *TRADE_ORDER,
        value="fix",
    )

    def apply_rate(df: DataFrame, fx_rate: Column) -> DataFrame:
        return df.select(
            "uuid",
            "symbol",
            quote,
            fx_rate.alias(f"{currency.lower()}_rate"),
            (col("notional") * fx_rate).alias(f"{currency.lower()}_notional"),
        )

    unexpired_rate = when(col("trade_timestamp") <= col("fix.expiry"), col("fix.rate"))
    return apply_rate(domestic_trades, lit(1.0)).unionByName(
        apply_rate(foreign_trades, unexpired_rate)
    )


def find_conversion_routes(
    trades: DataFrame, instruments: DataFrame, currency: str = REPORTING_CURRENCY
) -> DataFrame:
    """Value each day's traded assets in ``currency`` via the shortest path of traded pairs.

    A breadth-first search runs over all days at once, one join per hop. An asset without a route
    that day gets nulls.
    """
    node_keys = ["trade_date", "asset"]
    edges = materialize(_build_daily_rate_edges(trades, instruments))
    assets = edges.select(*node_keys).distinct()
    source_nodes = assets.filter(col("asset") == currency).withColumns(
        {"hops": lit(0), "via_symbol": lit(None).cast("string"), "value": lit(1.0)}
    )
    value, price = col("value"), col("price")
    converted_value = when(col("is_base"), value * price).otherwise(value / price)
    levels = [source_nodes]
    for hops in count(1):
        frontier = levels[-1].select(
            "trade_date", col("asset").alias("other_asset"), value
        )
        # Edges are bidirectional, so visited neighbors can only be in the last two levels.
        visited = reduce(DataFrame.unionByName, levels[-2:])
        next_level = materialize(
            lookup_join(edges, frontier, ["trade_date", "other_asset"])
            .groupBy(*node_keys)
            .agg(
                lit(hops).alias("hops"),
                F.min("symbol").alias("via_symbol"),
                min_by(converted_value, "symbol").alias("value"),
            )
            .join(visited, node_keys, "left_anti")
        )
        if next_level.isEmpty():
            break
        levels.append(next_level)
    routes = assets.join(reduce(DataFrame.unionByName, levels), node_keys, "left")
    return routes.withColumnRenamed("value", f"{currency.lower()}_value")


def _build_daily_rate_edges(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each pair's daily closing price as two graph edges, one in each direction."""
    base = col("base_asset")
    quote = col("quote_asset")
    directed_edges = stack(lit(2), base, quote, lit(True), quote, base, lit(False))
    return (
        filter_valid_price(trades)
        .groupBy("symbol", trade_date())
        .agg(last_price().alias("price"))
        .join(_filter_valid_pairs(instruments), "symbol")
        .select(
            "trade_date",
            "symbol",
            "price",
            directed_edges.alias("asset", "other_asset", "is_base"),
        )
    )

"""Scores trades by how unusual their size, price step, pace and conditions are for their symbol.

Each feature is binned, and the model stores bin frequencies per symbol. A feature's surprisal is
the negative base-2 logarithm of its bin's frequency, so one more bit means half as common.
Frequencies are smoothed toward the asset class prior, which dominates for symbols with few trades.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log2,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tickwright.functions.clock import micros_between
from tickwright.functions.trade import ARRIVAL_ORDER, is_positive
from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import running_last
from tickwright.operators.selection import (
    select_trade_columns,
    order_by_arrival,
    filter_valid_price,
)
from tickwright.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema

# A double's exponent range bounds these features' bin cardinality; condition sets are unbounded.
MAGNITUDE_FEATURES = ("size", "price_step", "pace")
FEATURES = (*MAGNITUDE_FEATURES, "conditions")
BIN_COUNT_SCHEMA = build_schema(symbol=STRING, trait=STRING, bin=STRING, seen=LONG)
LAST_TRADE_SCHEMA = build_schema(
    symbol=STRING, last_trade=build_schema(trade_timestamp=TIMESTAMP, price=DOUBLE)
)
SCORE_SCHEMA = build_schema(
    uuid=STRING,
    symbol=STRING,
    trade_timestamp=TIMESTAMP,
    **{f"{feature}_surprise": DOUBLE for feature in FEATURES},
    anomaly_score=DOUBLE,
    main_reason=STRING,
)

# Weight of the asset class prior, as an equivalent number of the symbol's own trades.
CLASS_WEIGHT = 50

# Sentinel bins for values that cannot be placed on a log scale.
MISSING = "missing"
ZERO = "zero"
IMPOSSIBLE = "impossible"


def get_last_trades(trades: DataFrame) -> DataFrame:
    """Return each symbol's last validly priced trade by arrival, to compare its next trade with."""
    last_trade = max_by(struct("trade_timestamp", "price"), struct(*ARRIVAL_ORDER))
    return (
        filter_valid_price(trades).groupBy("symbol").agg(last_trade.alias("last_trade"))
    )


def _log_scale_bin(value: Column, base: float) -> Column:
    """Bin a value by powers of ``base``, with sentinel bins for null, zero and invalid values."""
    return (
        when(value.isNull(), MISSING)
        .when(value == 0, ZERO)
        .when((value < 0) | (value >= math.inf), IMPOSSIBLE)
        .otherwise(floor(log(base, value)).cast("string"))
    )


def extract_binned_features(
    trades: DataFrame, last_trades: DataFrame | None = None
) -> DataFrame:
    """Return one row per uuid with the bin of each feature, including for invalid trades.

    Each trade is compared with its symbol's previous validly priced trade; ``last_trades`` is the
    ``get_last_trades`` output for earlier batches. The conditions bin is the set of codes itself.
    """
    codes = sort_array(array_distinct(coalesce("trade_conditions", array())))
    row_level_bins = _log_scale_bin(col("volume"), 2.0).alias("size"), to_json(
        codes
    ).alias("conditions")
    trades = select_trade_columns(trades, "price", "ingest_timestamp", *row_level_bins)
    is_valid = is_positive("price") & isnotnull("trade_timestamp")
    previous = running_last(when(is_valid, struct("trade_timestamp", "price")))
    df = (
        order_by_arrival(trades.filter(isnotnull("symbol")))
        .preceding(previous=previous)
        .rows
    )
    df = df.unionByName(
        trades.filter(isnull("symbol")).distinct(), allowMissingColumns=True
    )
    if last_trades is not None:
        df = lookup_join(df, last_trades, ["symbol"], "left")
        df = df.withColumn("previous", coalesce("previous", "last_trade"))
    price_step_bin = _log_scale_bin(F.abs(log("price") - log("previous.price")), 2.0)
    relative_bins = {
        "price_step": when(~is_positive("price"), IMPOSSIBLE).otherwise(price_step_bin),
        "pace": _log_scale_bin(
            micros_between("previous.trade_timestamp", "trade_timestamp"), 4.0
        ),
    }
    return select_trade_columns(df.withColumns(relative_bins), *FEATURES)


def fit_bin_counts(observations: DataFrame) -> DataFrame:
    """Fit the model by counting observations per symbol, feature and bin."""
    unpivoted = observations.unpivot("symbol", list(FEATURES), "trait", "bin")
    return unpivoted.groupBy("symbol", "trait", "bin").agg(count("*").alias("seen"))


def _build_histograms(bin_counts: DataFrame, key: str, output_col: str) -> DataFrame:
    """Build a struct per key with its ``total`` trades and a bin-to-count map per magnitude feature."""

    def build_bin_map(feature: str) -> Column:
        entry = when(col("trait") == feature, struct("bin", "seen"))
        return map_from_entries(collect_list(entry)).alias(feature)

    total = (F.sum("seen") / len(FEATURES)).alias("total")
    return bin_counts.groupBy(key).agg(
        struct(total, *map(build_bin_map, MAGNITUDE_FEATURES)).alias(output_col)
    )


def score(
    observations: DataFrame, bin_counts: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return each trade's per-feature surprisals, their sum, and the top contributing feature."""
    asset_classes = instruments.select("symbol", "asset_class")
    class_bin_counts = (
        lookup_join(bin_counts, asset_classes, ["symbol"], "left")
        .groupBy("asset_class", "trait", "bin")
        .agg(F.sum("seen").alias("seen"))
    )
    df = lookup_join(observations, asset_classes, ["symbol"], "left")
    df = lookup_join(
        df, _build_histograms(bin_counts, "symbol", "own"), ["symbol"], "left"
    )
    df = lookup_join(
        df,
        _build_histograms(class_bin_counts, "asset_class", "peers"),
        ["asset_class"],
        "left",
    )
    for scope, key, counts in (
        ("own", "symbol", bin_counts),
        ("peers", "asset_class", class_bin_counts),
    ):
        condition_counts = counts.filter(col("trait") == "conditions").select(
            key, "bin", "seen"
        )
        df = lookup_join(
            df,
            condition_counts.toDF(key, "conditions", f"{scope}_set"),
            [key, "conditions"],
            "left",
        )

    def get_bin_count(scope: str, feature: str) -> Column:
        return (
            col(scope)[feature][col(feature)]
            if feature in MAGNITUDE_FEATURES
            else col(f"{scope}_set")
        )

    def compute_surprisal(feature: str) -> Column:
        symbol_count, class_count = (
            zeroifnull(get_bin_count(scope, feature)) for scope in ("own", "peers")
        )
        class_prior = (class_count + 0.5) / (zeroifnull("peers.total") + 1)
        return log2(
            (zeroifnull("own.total") + CLASS_WEIGHT)
            / (symbol_count + CLASS_WEIGHT * class_prior)
        )

    score_cols = {feature: f"{feature}_surprise" for feature in FEATURES}
    reasons = (
        struct(col(name).alias("bits"), lit(feature).alias("trait"))
        for feature, name in score_cols.items()
    )
    scores = select_trade_columns(
        df,
        *(
            compute_surprisal(feature).alias(name)
            for feature, name in score_cols.items()
        ),
    )
    return scores.withColumns(
        {
            "anomaly_score": sum(map(col, score_cols.values())),
            "main_reason": greatest(*reasons)["trait"],
        }
    )

"""Approximate aggregations and sampling with memory use independent of the number of trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    xxhash64,
    zeroifnull,
)

from tickwright.functions.clock import utc_date
from tickwright.functions.trade import is_positive, notional, trade_date
from tickwright.operators.joins import lookup_join
from tickwright.operators.selection import (
    deduplicate_by_uuid,
    filter_with_symbol_and_time,
    filter_valid_price_and_volume,
)

# 2^14 registers: at most 16 KiB per digest and a standard error near 0.8%.
DIGEST_PRECISION = 14
SKETCH_BRANCHES = 512


def estimate_notional_quantiles(
    trades: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of trade notional per symbol, to within ``rank_error`` in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(notional(), fractions, int(1 / rank_error))
    return (
        filter_valid_price_and_volume(trades)
        .groupBy("symbol")
        .agg(
            count("*").alias("trade_count"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def build_daily_digests(trades: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog digests of symbols and summary groups per ingest date."""
    # Hash first so that the empty-string symbol is counted; the sketch would otherwise skip it.
    symbol_hash = xxhash64("symbol")
    group_hash = xxhash64("symbol", "trade_timestamp")
    return (
        filter_with_symbol_and_time(trades)
        .groupBy(utc_date("ingest_timestamp").alias("ingest_date"))
        .agg(
            count("*").alias("trade_count"),
            hll_sketch_agg(symbol_hash, DIGEST_PRECISION).alias("symbol_digest"),
            hll_sketch_agg(group_hash, DIGEST_PRECISION).alias("group_digest"),
        )
    )


def estimate_distinct_counts(digests: DataFrame) -> DataFrame:
    """Estimate distinct symbols and groups per day, plus a grand total row with a null date."""
    measures = (
        zeroifnull(F.sum("trade_count")).alias("trade_count"),
        hll_sketch_estimate(hll_union_agg("symbol_digest")).alias("symbol_estimate"),
        hll_sketch_estimate(hll_union_agg("group_digest")).alias("group_estimate"),
    )
    daily_counts = digests.groupBy("ingest_date").agg(*measures)
    return daily_counts.unionByName(digests.agg(*measures), allowMissingColumns=True)


def find_frequent_sizes(trades: DataFrame, support: float = 0.001) -> DataFrame:
    """Find the (symbol, volume) pairs that make up at least ``support`` of all trades, in one pass.

    A frequent-items sketch with 32 / support counters overcounts by less than support / 8. A cutoff
    of 0.75 * support keeps every frequent pair and none below support / 2. Per-task sketches are
    merged in a two-level tree aggregation, so no single task has to merge them all.
    """
    items = trades.filter(isnotnull("symbol") & is_positive("volume")).select(
        concat_ws(" ", col("volume").cast("string"), "symbol").alias("item")
    )
    num_counters = lit(int(32 / support))
    salted_items = items.withColumn("branch", spark_partition_id() % SKETCH_BRANCHES)
    sketches = salted_items.groupBy("branch").agg(
        call_function("approx_top_k_accumulate", col("item"), num_counters).alias(
            "sketch"
        ),
        count("*").alias("rows"),
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    most_frequent = call_function(
        "approx_top_k_estimate", merged_sketch, lit(int(2 / support))
    )
    parts = split("item", " ", 2)
    return (
        sketches.groupBy(lit(True))
        .agg(most_frequent.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top"), "total_rows")
        .filter(col("count") >= 0.75 * support * col("total_rows"))
        .select(
            parts[1].alias("symbol"),
            parts[0].cast("double").alias("volume"),
            col("count").alias("count_estimate"),
            "total_rows",
        )
    )


def stratified_sample(trades: DataFrame, per_stratum: int = 20) -> DataFrame:
    """Sample the lowest uuids per symbol and UTC day, weighted to represent all distinct trades.

    Uuids are random, so the sample is uniform within a stratum and deterministic across runs.
    """
    stratum_key = ["symbol", "trade_date"]
    distinct_trades = deduplicate_by_uuid(trades, "price", "volume").select(
        "uuid", "symbol", trade_date(), "price", "volume"
    )
    weights = distinct_trades.groupBy(*stratum_key).agg(
        greatest(count("*") / per_stratum, lit(1.0)).alias("sample_weight")
    )
    row_number = F.row_number().over(Window.partitionBy(*stratum_key).orderBy("uuid"))
    sample = (
        distinct_trades.withColumn("place", row_number)
        .filter(col("place") <= per_stratum)
        .drop("place")
    )
    return lookup_join(sample, weights, stratum_key)

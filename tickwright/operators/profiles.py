"""Data profiling for the detail table: row validation, column profiles and condition code usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    greatest,
    grouping,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from tickwright.functions.clock import utc_date
from tickwright.functions.trade import (
    has_plausible_time,
    is_finite,
    is_positive,
    sum_where,
)
from tickwright.operators.joins import lookup_join
from tickwright.schemas import DETAIL_SCHEMA, TRADE_SCHEMA, conform_to_schema


def with_verdict(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each row's first failed validation check, or 'ok'."""
    listed_symbols = instruments.select("symbol", lit(True).alias("listed"))
    is_all_null = least(*(isnull(name) for name in TRADE_SCHEMA.names))
    verdict = (
        when(is_all_null, "null_trade")
        .when(isnull("symbol"), "no_symbol")
        .when(isnull("listed"), "unlisted_symbol")
        .when(isnull("trade_timestamp"), "no_time")
        .when(~has_plausible_time(), "bad_time")
        .when(isnull("price") | ~is_positive("price"), "bad_price")
        .when(
            isnull("volume") | ~is_finite("volume") | (col("volume") < 0), "bad_volume"
        )
        .otherwise("ok")
    )
    joined = lookup_join(
        conform_to_schema(trades, DETAIL_SCHEMA), listed_symbols, ["symbol"], "left"
    )
    return joined.select(*DETAIL_SCHEMA.names, verdict.alias("verdict"))


def profile_columns(trades: DataFrame) -> DataFrame:
    """Compute null, distinct and top-value counts per column and ingest date in a single scan."""
    columns = ["uuid", *TRADE_SCHEMA.names]
    column_name = coalesce(*(when(grouping(name) == 0, name) for name in columns))
    is_non_null = greatest(*(isnotnull(name) for name in columns))
    frequencies = (
        trades.withColumn("ingest_date", utc_date("ingest_timestamp"))
        .groupingSets(
            [["ingest_date", name] for name in columns], "ingest_date", *columns
        )
        .agg(column_name.alias("column_name"), count("*").alias("rows"))
    )
    row_count = col("rows")
    return frequencies.groupBy("ingest_date", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_where(~is_non_null, row_count).alias("null_count"),
        count_if(is_non_null).alias("distinct_count"),
        F.max(when(is_non_null, row_count).otherwise(0)).alias("top_count"),
    )


def count_condition_usage(trades: DataFrame, codes: DataFrame) -> DataFrame:
    """Count trades and symbols per condition code, grouping trades without a code under null.

    ``trade_conditions`` may be an array or a variant.
    """
    conditions = col("trade_conditions").cast("array<string>").alias("conditions")
    return (
        trades.groupBy("symbol", conditions)
        .count()
        .withColumn("code", explode_outer(array_distinct(array_compact("conditions"))))
        .groupBy("code")
        .agg(
            F.sum("count").alias("trade_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
        .join(codes, "code", "left")
        .select("code", "meaning", "trade_count", "symbol_count")
    )

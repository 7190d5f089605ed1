"""Skewed keys are distributed across tasks without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    spark_partition_id,
    unix_micros,
)

from tests.support.compare import assert_same_rows
from tests.support.datasets import write_dataset
from tests.support.plans import get_final_plan, get_physical_plan
from tickwright.operators import ordered, prices
from tickwright.operators.cuts import Cuts
from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import SlicedSeries
from tickwright.plans import market, summaries
from tickwright.plans.registry import get_equivalent_sql
from tickwright.session import settings

ROW_COUNT = 30_000


def make_skewed_trades(spark, time_expr, uuid="id"):
    """Generate trades where one hot symbol accounts for two thirds of the rows."""
    return spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 > 0, 'HOT', string(id % 99)) AS symbol",
        f"timestamp_millis({time_expr}) AS trade_timestamp",
        f"md5(string({uuid})) AS uuid",
        f"double({uuid} % 7 + 1) AS price",
        "1D AS volume",
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("time", ["id", "0"], ids=["spread in time", "at one instant"])
def test_hot_symbol_is_split_across_partitions(spark, as_if_large, time):
    series = SlicedSeries.by_size(
        make_skewed_trades(spark, time), ["symbol"], ["trade_timestamp", "uuid"]
    )
    assert max_partition_rows(series.rows) < ROW_COUNT / 4


def test_hot_key_is_deduplicated_before_shuffle(spark, as_if_large):
    trades = make_skewed_trades(spark, "0", uuid="if(id % 3 > 0, 0, id)")
    series = SlicedSeries.by_size(trades, ["symbol"], ["uuid"])
    assert series.cuts.crowded and max_partition_rows(series.rows) < ROW_COUNT / 4


def test_slice_number_counts_boundaries_at_or_before_row(spark, as_if_large):
    trades = make_skewed_trades(spark, "nullif(id % 500, 0)")
    cuts = Cuts.sampled(trades, ["symbol"], ["trade_timestamp"])
    bounds = [
        cut["trade_timestamp"] for cut in cuts.positions if cut["symbol"] == "HOT"
    ]
    local_index = array_size(
        F.filter(lit(bounds), lambda t: t <= unix_micros("trade_timestamp"))
    )
    numbered_df = cuts.number(trades.filter("symbol = 'HOT'"), "number")
    assert len(bounds) > 16
    assert numbered_df.filter(
        col("number") != local_index + len(cuts.positions) - len(bounds)
    ).isEmpty()


def test_sliced_windows_match_native_windows(spark, as_if_large):
    df = spark.range(600).selectExpr(
        "if(id % 3 > 0, -1, id % 30) AS key",
        "id",
        "if(id % 40 < 3, hash(id), NULL) AS value",
    )
    value = col("value")

    def build_lag_lead_columns(window):
        return {
            "back": lag("id", 12).over(window),
            "ahead": lead("id", 12).over(window),
        }

    series = SlicedSeries.by_size(df, ["key"], ["id"])
    sliced_df = (
        series.running(
            total=ordered.running_sum(value), peak=ordered.running_max(value)
        )
        .preceding(previous=ordered.running_last(value))
        .nearby(12, build_lag_lead_columns)
    )
    key_window = Window.partitionBy("key").orderBy("id")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    expected = {
        "total": F.sum(value).over(key_window),
        "peak": F.max(value).over(key_window),
        "previous": last(value, ignorenulls=True).over(preceding_window),
    }
    assert series.is_sliced
    assert_same_rows(
        sliced_df, df.withColumns(expected | build_lag_lead_columns(key_window))
    )


@pytest.fixture(scope="module", params=["hot symbol", "hot instant"])
def skewed(request, typical, tmp_path_factory):
    """Write a dataset with a third of the trades on one symbol, seconds apart or simultaneous."""
    trades = typical.rows("trades")[:6000]
    template = next(
        trade for trade in trades if trade["symbol"] and trade["trade_timestamp"]
    )
    step_micros = 5_000_000 if request.param == "hot symbol" else 0
    for trade in trades:
        if (bucket := int(trade["uuid"][:3], 16)) < 16**3 / 3:
            timestamp = template["trade_timestamp"] + bucket * step_micros
            trade.update(symbol=template["symbol"], trade_timestamp=timestamp)
    tables = {"trades": trades, "instruments": typical.rows("instruments")}
    return write_dataset(tmp_path_factory.mktemp("skewed"), tables, like=typical)


@pytest.mark.parametrize(
    "job",
    [
        market.bad_tick_detection,
        market.running_vwap,
        market.tick_rule_flow,
        market.trade_markouts,
        summaries.notional_trailing_mean,
    ],
)
def test_slicing_skewed_data_preserves_results(spark, as_if_large, skewed, job):
    assert_same_rows(job(spark, skewed.path), skewed.sql(get_equivalent_sql(job)))


def test_hot_symbol_running_totals_scan_once_and_reuse_shuffle(
    spark, as_if_large, folder
):
    make_skewed_trades(spark, "id").write.parquet((folder / "trades").path)
    plan = get_final_plan(
        prices.compute_intraday_vwap(spark.read.parquet((folder / "trades").path))
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_non_broadcast_lookup_uses_skew_join(spark, as_if_large):
    trades = make_skewed_trades(spark, "id")
    totals = trades.groupBy("symbol").agg(F.sum("price").alias("total"))
    joined_df = (
        lookup_join(trades, totals, ["symbol"])
        .groupBy("symbol")
        .agg(max_by("total", "uuid"))
    )
    config_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with settings(spark, {f"spark.sql.adaptive.{key}": "100k" for key in config_keys}):
        assert "skew=true" in get_final_plan(joined_df)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, typical):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(market.realized_volatility(spark, typical.path))
    filters, schema = re.search(r"PushedFilters: (.*), ReadSchema: (.*)", plan).groups()
    assert "GreaterThan(price,0.0)" in filters and "IsNotNull(symbol)" in filters
    assert sorted(re.findall(r"(\w+):", schema)) == [
        "price",
        "symbol",
        "trade_timestamp",
        "uuid",
    ]

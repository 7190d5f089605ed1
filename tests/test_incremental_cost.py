"""Test that small incremental updates to large tables need little I/O."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tests.support.datasets import FileStreamFeeder
from tests.support.plans import get_physical_plan, find_unscalable_operators
from tickwright.functions.clock import DAY
from tickwright.maintenance.candles import MinuteCandleTable
from tickwright.plans import ingest, maintenance, quality
from tickwright.schemas import DETAIL_SCHEMA
from tickwright.session import settings
from tickwright.sources.tables import stream_table
from tickwright.storage.versioned_table import VersionedTable, partition_of
from tickwright.streaming import live_tables, tape_matching

TRADES_PER_DAY = 43_200


@pytest.fixture
def scans(spark, monkeypatch):
    """Capture the file scans in the physical plan of every Parquet write in the test."""
    captured_scans = []
    original_write = DataFrameWriter.parquet

    def capture_scans_and_write(writer, *args, **kwargs):
        assert not find_unscalable_operators(writer._df)
        captured_scans.extend(re.findall("FileScan .*", get_physical_plan(writer._df)))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_scans_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield captured_scans


def has_lower_bound_pushdown(scans, pattern, column):
    """Check that scans matching `pattern` exist and all push down a lower bound on `column`."""
    pushed_filters = [
        scan.partition("PushedFilters")[2] for scan in scans if re.search(pattern, scan)
    ]
    return pushed_filters and all(
        re.search(rf"GreaterThan(OrEqual)?\({column},", s) for s in pushed_filters
    )


def make_trades(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "string(id) AS uuid",
        "string(id % 20) AS symbol",
        f"timestamp_seconds(id % {TRADES_PER_DAY} * 2) AS trade_timestamp",
        "double(id % 7 + 1) AS price",
        "1D AS volume",
        "timestamp_seconds(id * 2) AS ingest_timestamp",
    )


def candles(trades, location):
    trade_expr = "struct(price AS p, symbol AS s, unix_millis(trade_timestamp) AS t, volume AS v)"
    payload_expr = (
        f"to_json(struct(array({trade_expr}) AS data, 'trade' AS type)) AS payload"
    )
    return live_tables.start_minute_candles(
        trades.selectExpr("1L AS message_id", payload_expr), location
    )


def venues(trades, location):
    columns = ["symbol", "venue", "quote_asset"]
    instruments_df = trades.sparkSession.createDataFrame([("1", "V", "DLR")], columns)
    return live_tables.start_venue_turnover(trades, instruments_df, location)


def matches(trades, location):
    id_columns = {
        "report_id": col("uuid").cast("long"),
        "trade_ref": col("uuid").cast("long"),
    }
    reports_df = trades.withColumns({**id_columns, "report_kind": lit("new")})
    return tape_matching.start_tape_matching(reports_df, trades, location)


@pytest.mark.parametrize(
    "build", [live_tables.windowed_means, live_tables.bursts, candles, venues, matches]
)
def test_small_batch_avoids_full_partition_scan_and_rewrite(
    spark, folder, tmp_path, scans, build
):
    def ingest_batch(trades):
        trades.write.mode("append").parquet((folder / "inbox").path)
        stream_df = spark.readStream.schema(trades.schema).parquet(
            (folder / "inbox").path
        )
        existing_files = set((tmp_path / "live").rglob("*.parquet"))
        scans.clear()
        build(stream_df, folder / "live").catch_up()
        new_files = set((tmp_path / "live").rglob("*.parquet")) - existing_files
        return {file.parent.parent.name for file in new_files}, new_files

    initial_dirs, files = ingest_batch(make_trades(spark, 0, TRADES_PER_DAY))
    assert sum(pq.read_metadata(file).num_rows for file in files) > 5000
    _, files = ingest_batch(
        make_trades(spark, TRADES_PER_DAY + 500, TRADES_PER_DAY + 510)
    )
    assert 0 < sum(pq.read_metadata(file).num_rows for file in files) <= 40
    if rescans := [
        scan for scan in scans if any(name in scan for name in initial_dirs)
    ]:
        assert build in (venues, matches) and has_lower_bound_pushdown(
            rescans, "", "(window_start|trade_timestamp)"
        )


def test_tape_matching_evicts_state_partitions_beyond_horizon(
    spark, hostile, folder, tmp_path
):
    trade_feeder = FileStreamFeeder(
        spark, hostile, "trades", tmp_path, ["trade_timestamp"], parts=2
    )
    reports_df = stream_table(spark, hostile.path, "tape_reports")
    while trade_feeder.deliver():
        tape_matching.start_tape_matching(
            reports_df, trade_feeder.stream(), folder, horizon=4 * DAY
        ).catch_up()
    state_dirs = VersionedTable(folder / "memory", DETAIL_SCHEMA).version().folders
    assert min(map(partition_of, state_dirs)) == "2024-03-10"


def test_candle_refresh_pushes_down_ingest_timestamp_filter(
    spark, typical, folder, scans
):
    trades = typical.frame(spark, "trades")
    MinuteCandleTable(folder).catch_up(trades.filter("ingest_timestamp < '2024-03-08'"))
    scans.clear()
    MinuteCandleTable(folder).catch_up(trades.filter("ingest_timestamp < '2024-03-09'"))
    assert has_lower_bound_pushdown(scans, "trades.parquet", "ingest_timestamp")


def test_tape_reconciliation_and_backfill_push_down_date_filter(spark, typical, scans):
    plan = get_physical_plan(quality.tape_reconciliation(spark, typical.path))
    assert has_lower_bound_pushdown(
        re.findall("FileScan .*", plan), "trades.parquet", "trade_timestamp"
    )
    maintenance.detail_backfill_merge(spark, typical.path)
    assert has_lower_bound_pushdown(scans, r"IsNull\(trade_ref\)", "trade_timestamp")


def test_consumer_skips_payloads_before_start_time(spark, typical, scans):
    ingest.topic_start_from_time(spark, typical.path)
    assert has_lower_bound_pushdown(scans, "ReadSchema: .*payload", "appended_at")

"""Table maintenance is idempotent, order-independent and safe to interrupt."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, isnull, lit

from tests.support.compare import assert_same_rows, to_rows
from tickwright.functions.clock import DAY, SECOND
from tickwright.maintenance.candles import MinuteCandleTable
from tickwright.maintenance.detail import PartitionedDetailTable, DataLossError
from tickwright.maintenance.loads import split_into_daily_loads
from tickwright.maintenance.summaries import (
    CurrentSummaryTable,
    SummaryLogTable,
    rebuild_summary,
    repair_summary,
)
from tickwright.maintenance.symbol_history import SymbolHistoryTable
from tickwright.maintenance.tape import TapeTradeTable
from tickwright.operators import duplicates
from tickwright.operators.joins import get_time_range
from tickwright.operators.messages import with_ingest_metadata
from tickwright.operators.summary import get_latest_revisions, summarize
from tickwright.plans import maintenance, summaries
from tickwright.plans.registry import get_equivalent_sql
from tickwright.schemas import SUMMARY_SCHEMA, SUMMARY_GROUP_SCHEMA
from tickwright.session import settings
from tickwright.storage.batch_table import BatchTable


@pytest.fixture
def trades(spark, hostile):
    return hostile.frame(spark, "trades")


@pytest.fixture
def detail(trades, folder):
    detail = PartitionedDetailTable(folder)
    detail.append(trades)
    return detail


def test_compaction_reports_stats_per_date(spark, data):
    expected = data.sql("""
        SELECT timezone('UTC', trade_timestamp)::DATE AS trade_date, count(*) AS rows_before,
               count(DISTINCT uuid) AS rows_after, count(DISTINCT symbol) AS symbol_count,
               min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade,
               1 AS file_count
        FROM trades
        GROUP BY trade_date
        """)
    assert_same_rows(maintenance.detail_compaction(spark, data.path), expected)


def test_compaction_deduplicates_by_uuid_and_is_idempotent(detail, hostile):
    for _ in range(2):
        detail.compact(detail.table.read())
        stored_df = detail.table.read().drop("trade_ref")
        assert_same_rows(stored_df, hostile.sql("SELECT DISTINCT * FROM trades"))


def test_compaction_that_loses_rows_is_not_committed(detail, trades, monkeypatch):
    monkeypatch.setattr(
        detail.table, "clustered", lambda df: df.filter("symbol <> 'HOT'")
    )
    with pytest.raises(DataLossError):
        detail.compact(detail.table.read())
    assert detail.table.read().count() == trades.count()


def make_single_date_trades(spark, start, end):
    """Generate synthetic trades with values derived from each id in [start, end)."""
    return spark.range(start, end, numPartitions=1).selectExpr(
        "md5(string(id)) AS uuid",
        "array('1') AS trade_conditions",
        "double(id) AS price",
        "'A' AS symbol",
        "timestamp_seconds(id) AS trade_timestamp",
        "1D AS volume",
        "timestamp_seconds(id) AS ingest_timestamp",
    )


@pytest.fixture(params=["few copies", "many copies"])
def either_way(request, monkeypatch):
    if request.param == "many copies":
        monkeypatch.setattr(duplicates, "MAX_BROADCAST_HASHES", 0)


def test_late_rows_are_compacted_without_rewriting_partition(spark, folder, either_way):
    detail = PartitionedDetailTable(folder)
    detail.compact(make_single_date_trades(spark, 0, 5000))
    (base_folder,) = detail.table.version().folders
    for start, end in ((4990, 5000), (4990, 5010), (4990, 5020)):
        for _ in range(2):
            detail.append(make_single_date_trades(spark, start, end))
        detail.compact()
        first, *others = detail.table.version().folders
        assert (
            first == base_folder and len(others) <= 1 and not detail.table.uncompacted()
        )
        assert_same_rows(
            detail.read().drop("trade_ref"), make_single_date_trades(spark, 0, end)
        )

    detail.append(make_single_date_trades(spark, 4000, 15_000))
    detail.compact()
    assert len(detail.table.version().folders) == 1
    assert_same_rows(
        detail.read().drop("trade_ref"), make_single_date_trades(spark, 0, 15_000)
    )


def test_compaction_that_loses_late_row_is_not_committed(spark, folder, monkeypatch):
    detail = PartitionedDetailTable(folder)
    detail.compact(make_single_date_trades(spark, 0, 5000))
    detail.append(make_single_date_trades(spark, 4990, 5010))
    version_before = detail.table.version()
    monkeypatch.setattr(
        detail.table, "clustered", lambda df: df.filter("price <> 5005")
    )
    with pytest.raises(DataLossError, match="^1 uuids"):
        detail.compact()
    assert detail.table.version() == version_before


def test_compaction_preserves_uuids_with_hash_collisions(spark, folder, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: crc32(column) % 4000)
    detail = PartitionedDetailTable(folder)
    for start, end in ((0, 5000), (4900, 5100)):
        detail.append(make_single_date_trades(spark, start, end))
        detail.compact()
    assert_same_rows(
        detail.read().drop("trade_ref"), make_single_date_trades(spark, 0, 5100)
    )


@pytest.mark.parametrize("codec", [None, "snappy"])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, folder, tmp_path, codec
):
    with settings(
        spark, {"spark.sql.parquet.compression.codec": codec} if codec else {}
    ):
        PartitionedDetailTable(folder).append(make_single_date_trades(spark, 0, 10))
    (file,) = tmp_path.rglob("*.parquet")
    assert (
        pq.read_metadata(file).row_group(0).column(0).compression
        == (codec or "zstd").upper()
    )


def test_backfill_is_idempotent_and_preserves_existing_rows(spark, detail, hostile):
    for _ in range(2):
        detail.backfill(hostile.frame(spark, "tape_reports"))
    expected = hostile.sql(get_equivalent_sql(maintenance.detail_backfill_merge))
    assert_same_rows(detail.backfilled().select(*expected.column_names), expected)
    captured_df = detail.table.read().filter(isnull("trade_ref")).drop("trade_ref")
    assert_same_rows(captured_df, hostile.rows("trades"))


def test_expiry_interrupted_before_delete_does_not_double_count(
    detail, folder, hostile
):
    def failing_commit(**changes):
        raise InterruptedError

    detail.table.commit = failing_commit
    with pytest.raises(InterruptedError):
        detail.expire()
    assert not detail.history.read().isEmpty()
    restarted = PartitionedDetailTable(folder)
    for _ in range(2):
        restarted.expire()
    expected = hostile.sql(get_equivalent_sql(maintenance.detail_retention_rollup))
    assert_same_rows(restarted.totals_by_tier(), expected)


@pytest.mark.parametrize("own_rows", [False, True])
def test_compaction_before_expiry_retry_counts_each_trade_once(
    detail, folder, hostile, own_rows
):
    detail.compact()
    detail.total_expired()
    restarted = PartitionedDetailTable(folder)
    restarted.compact(restarted.table.read() if own_rows else None)
    restarted.expire()
    (trade_count,) = restarted.totals_by_tier().select(F.sum("trade_count")).first()
    assert trade_count == len({row["uuid"] for row in hostile.rows("trades")})


def test_upkeep_deletes_own_unused_files_and_lists_others(
    spark, detail, trades, folder
):
    detail.upkeep(date(2024, 3, 14))
    on_disk_df = spark.read.parquet(
        (folder / "detail/data").path, recursiveFileLookup=True
    )
    assert 0 < on_disk_df.count() == detail.read().count() < trades.count() / 2
    assert not detail.table.unused_folders()

    version_before = detail.table.version()
    PartitionedDetailTable(folder).upkeep(date(2024, 3, 14))
    assert detail.table.version() == version_before
    PartitionedDetailTable(folder).upkeep(date(2025, 1, 1))
    assert len(detail.table.unused_folders()) == len(version_before.folders) - 1


def test_summary_compaction_is_not_visible_until_committed(spark, hostile, folder):
    summary = SummaryLogTable(folder)
    revisions = hostile.frame(spark, "summary_log")
    for _ in range(2):
        summary.append(revisions, "batch")
    start = datetime(2024, 3, 10, 0, 0, 15, tzinfo=UTC)
    summary.begin_compaction(start)
    assert_same_rows(summary.read(), revisions)

    orphans = summary.table.unused_folders()
    counts = []
    for cutoff in (start - SECOND, start):
        summary.compact(cutoff)
        counts.append(summary.read().count())
    assert (
        revisions.count() > counts[0] > counts[1]
        and summary.table.unused_folders() == orphans
    )
    assert_same_rows(
        get_latest_revisions(summary.read()), get_latest_revisions(revisions)
    )


def test_symbol_history_merge_handles_duplicate_late_and_tied_lookups(
    spark, hostile, folder
):
    lookups = hostile.frame(spark, "symbol_lookups")
    is_recent = col("looked_up_at") > get_time_range(lookups, "looked_up_at")[1] - DAY
    for predicate in (col("lookup_id") % 2 == 0, is_recent, lit(True), is_recent):
        SymbolHistoryTable(folder).merge(lookups.filter(predicate))
    expected = hostile.sql(get_equivalent_sql(maintenance.symbol_description_history))
    assert_same_rows(SymbolHistoryTable(folder).read(), expected)


def test_incremental_candle_refreshes_match_full_build(trades, hostile, folder):
    for cutoff in (
        datetime(2024, 3, 10, 12, tzinfo=UTC),
        datetime(2024, 3, 13, 14, 30, tzinfo=UTC),
    ):
        MinuteCandleTable(folder).catch_up(
            trades.filter(col("ingest_timestamp") <= cutoff)
        )
    MinuteCandleTable(folder).catch_up(trades)
    expected = hostile.sql(get_equivalent_sql(maintenance.bars_incremental_refresh))
    assert_same_rows(MinuteCandleTable(folder).read(), expected)


def reversed_duplicate_loads(df, arrival_col):
    return 2 * list(reversed(split_into_daily_loads(df, arrival_col).items()))


def test_summary_loads_are_idempotent_and_order_independent(spark, hostile, folder):
    for _, load in reversed_duplicate_loads(
        hostile.frame(spark, "summary_log"), "ingest_timestamp"
    ):
        CurrentSummaryTable(folder).merge(load)
    expected = hostile.sql(get_equivalent_sql(maintenance.summary_current_upsert))
    assert_same_rows(CurrentSummaryTable(folder).read(), expected)


def test_tape_loads_are_idempotent_and_order_independent(spark, hostile, folder):
    for day, load in reversed_duplicate_loads(
        hostile.frame(spark, "tape_reports"), "reported_at"
    ):
        TapeTradeTable(folder).merge(load, day.isoformat())
    expected = hostile.sql(get_equivalent_sql(maintenance.tape_corrections_merge))
    assert_same_rows(TapeTradeTable(folder).read(), expected)


def test_candle_loads_are_idempotent_and_order_independent(trades, hostile, folder):
    for _, load in reversed_duplicate_loads(trades, "ingest_timestamp"):
        MinuteCandleTable(folder).catch_up(load)
    expected = hostile.sql(get_equivalent_sql(maintenance.bars_incremental_refresh))
    assert_same_rows(MinuteCandleTable(folder).read(), expected)


def test_rebuild_overwrites_existing_summary(trades, hostile, folder):
    rebuild_summary(trades.withColumn("symbol", lit("GONE")), folder)
    expected = hostile.sql(get_equivalent_sql(summaries.summary_batch_rebuild))
    assert_same_rows(rebuild_summary(trades, folder), expected)


def test_summary_repair_fixes_missing_and_stale_rows_and_is_idempotent(trades, folder):
    summary = BatchTable(folder, SUMMARY_SCHEMA)
    summary.append(
        with_ingest_metadata(summarize(trades.filter(col("uuid") < "8"))), "half"
    )
    faults = {row["fault"] for row in to_rows(repair_summary(summary, trades))}
    assert faults == {"missing", "stale"}
    assert_same_rows(
        get_latest_revisions(summary.read()).select(*SUMMARY_GROUP_SCHEMA.names),
        summarize(trades),
    )
    assert repair_summary(summary, trades).isEmpty()

"""Test that live table results are unaffected by micro-batch boundaries, crashes and restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import SECOND, assert_same_rows, to_rows
from tests.support.datasets import FileStreamFeeder
from tickwright.functions import clock
from tickwright.plans import live, summaries
from tickwright.plans.registry import get_equivalent_sql
from tickwright.session import settings
from tickwright.sources.tables import BATCH_BYTES_KEY, stream_table
from tickwright.storage.versioned_table import VersionedTable
from tickwright.streaming import live_tables, tape_matching, watchers
from tickwright.streaming.runner import AVAILABLE_NOW_TRIGGER, drain

# UUIDs are random, so sorting by them makes nearly every trade arrive late.
SHUFFLED_ORDER = ["uuid"]
INGEST_ORDER = ["ingest_timestamp", "uuid"]


def crash_before_the_checkpoint(table):
    """Write a micro-batch, then fail before it is committed to the checkpoint."""

    def write_and_fail(batch_df, batch_label):
        table.write_batch(batch_df, batch_label)
        raise RuntimeError("planned")

    with pytest.raises(StreamingQueryException, match="planned"):
        replace(table, write_batch=write_and_fail).catch_up()


def crash_before_the_memory(table):
    """Fail a micro-batch after its output is written but before its state is committed."""
    original_commit = VersionedTable.commit

    def fail_on_state_commit(self, *args, **kwargs):
        if self.location.path.endswith("memory"):
            raise RuntimeError("planned")
        original_commit(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "commit", fail_on_state_commit)
        with pytest.raises(StreamingQueryException, match="planned"):
            table.catch_up()


def run_with_restarts(table_factory, feeders, inject_failure):
    """Restart the stream for each input batch, injecting a failure into the second."""
    batch_number = 0
    while all([feeder.deliver() for feeder in feeders]):
        batch_number += 1
        if batch_number == 2:
            inject_failure(table_factory())
        result = table_factory().catch_up()
    return result


def sliding_means(trades, location):
    return live_tables.windowed_means(trades, location, slide=5 * clock.SECOND)


@pytest.mark.parametrize(
    "build, job",
    [
        (sliding_means, summaries.notional_sliding_stream),
        (live_tables.last_prices, live.last_price_stream),
        (live_tables.bursts, live.trade_bursts_stream),
    ],
)
def test_aggregates_recover_with_out_of_order_trades(
    spark, hostile, folder, tmp_path, build, job
):
    trade_feeder = FileStreamFeeder(spark, hostile, "trades", tmp_path, SHUFFLED_ORDER)
    result = run_with_restarts(
        lambda: build(trade_feeder.stream(), folder),
        [trade_feeder],
        crash_before_the_checkpoint,
    )
    assert_same_rows(result, hostile.sql(get_equivalent_sql(job)))


@pytest.mark.parametrize(
    "crash", [crash_before_the_checkpoint, crash_before_the_memory]
)
@pytest.mark.parametrize(
    "build, job",
    [
        (watchers.deduplicated_trades, live.trade_dedup_stream),
        (watchers.silence_alerts, live.silent_symbol_alerts_stream),
    ],
)
def test_watchers_recover_with_trades_in_ingest_order(
    spark, hostile, folder, tmp_path, build, job, crash
):
    trade_feeder = FileStreamFeeder(spark, hostile, "trades", tmp_path, INGEST_ORDER)
    result = run_with_restarts(
        lambda: build(trade_feeder.stream(), folder), [trade_feeder], crash
    )
    assert_same_rows(result, hostile.sql(get_equivalent_sql(job)))


def test_venue_turnover_recovers_after_crash(spark, hostile, folder, tmp_path):
    trade_feeder = FileStreamFeeder(
        spark, hostile, "trades", tmp_path, SHUFFLED_ORDER, parts=2
    )
    instruments_df = hostile.frame(spark, "instruments")
    result = run_with_restarts(
        lambda: live_tables.start_venue_turnover(
            trade_feeder.stream(), instruments_df, folder
        ),
        [trade_feeder],
        crash_before_the_checkpoint,
    )
    assert_same_rows(
        result, hostile.sql(get_equivalent_sql(live.venue_turnover_stream))
    )


def test_minute_candles_recover_after_crash(spark, hostile, folder, tmp_path):
    frame_feeder = FileStreamFeeder(
        spark, hostile, "feed_messages", tmp_path, ["received_at"], parts=2
    )
    result = run_with_restarts(
        lambda: live_tables.start_minute_candles(frame_feeder.stream(), folder),
        [frame_feeder],
        crash_before_the_checkpoint,
    )
    assert_same_rows(result, hostile.sql(get_equivalent_sql(live.live_candles_stream)))


def test_tape_matching_is_independent_of_arrival_order(
    spark, hostile, folder, tmp_path
):
    trade_feeder = FileStreamFeeder(
        spark, hostile, "trades", tmp_path, SHUFFLED_ORDER, parts=2
    )
    report_feeder = FileStreamFeeder(
        spark, hostile, "tape_reports", tmp_path, ["report_id"], parts=2
    )
    result = run_with_restarts(
        lambda: tape_matching.start_tape_matching(
            report_feeder.stream(), trade_feeder.stream(), folder
        ),
        [report_feeder, trade_feeder],
        crash_before_the_memory,
    )
    assert_same_rows(result, hostile.sql(get_equivalent_sql(live.tape_match_stream)))


def test_deduplication_state_expires_after_ten_minutes(spark, hostile, folder):
    watchers.deduplicated_trades(
        stream_table(spark, hostile.path, "trades"), folder
    ).catch_up()
    state_table = VersionedTable(folder / "memory", watchers.RECENT_TRADE_SCHEMA)
    max_ingest_timestamp = max(
        row["ingest_timestamp"] for row in hostile.rows("trades")
    )
    ages = [
        max_ingest_timestamp - row["last_seen"] for row in to_rows(state_table.read())
    ]
    assert ages and max(ages) <= 600 * SECOND


def test_watermark_emits_only_closed_bursts(spark, typical, folder):
    trades = stream_table(spark, typical.path, "trades")
    result = live_tables.bursts(trades, folder, lateness=clock.HOUR).catch_up()
    bursts = to_rows(typical.sql(get_equivalent_sql(live.trade_bursts_stream)))
    cutoff = max(burst["burst_end"] for burst in bursts) - (3600 + 15) * SECOND
    assert_same_rows(
        result, [burst for burst in bursts if burst["burst_end"] <= cutoff]
    )


def test_watermark_evicts_window_state_without_dropping_on_time_trades(
    spark, typical, folder, tmp_path
):
    trade_feeder = FileStreamFeeder(
        spark, typical, "trades", tmp_path, ["trade_timestamp"], parts=2
    )
    instruments_df = typical.frame(spark, "instruments")
    while trade_feeder.deliver():
        means_table = live_tables.windowed_means(
            trade_feeder.stream(), folder / "means", lateness=clock.MINUTE
        )
        drain(query := means_table.start(AVAILABLE_NOW_TRIGGER))
        turnover_table = live_tables.start_venue_turnover(
            trade_feeder.stream(), instruments_df, folder, clock.MINUTE
        )
        turnover_table.catch_up()
    assert query.lastProgress.stateOperators[0].numRowsRemoved > 0
    assert_same_rows(
        means_table.read(),
        typical.sql(get_equivalent_sql(summaries.notional_tumbling_stream)),
    )
    assert_same_rows(
        turnover_table.read(),
        typical.sql(get_equivalent_sql(live.venue_turnover_stream)),
    )


@pytest.mark.parametrize(
    "build",
    [watchers.deduplicated_trades, watchers.price_jump_alerts, watchers.silence_alerts],
)
def test_watcher_rejects_out_of_order_batch(spark, hostile, folder, tmp_path, build):
    trade_feeder = FileStreamFeeder(
        spark, hostile, "trades", tmp_path, SHUFFLED_ORDER, parts=2
    )
    with pytest.raises(StreamingQueryException, match="OutOfOrder"):
        while trade_feeder.deliver():
            build(trade_feeder.stream(), folder).catch_up()


@pytest.mark.parametrize(
    "job", [live.trade_dedup_stream, summaries.notional_tumbling_stream]
)
def test_unordered_files_are_processed_in_multiple_batches(
    spark, hostile, tmp_path, side_table, job
):
    hostile.frame(spark, "trades").repartition(3).write.parquet(
        f"{tmp_path}/trades.parquet"
    )
    with settings(spark, {BATCH_BYTES_KEY: "100000"}):
        assert_same_rows(
            job(spark, str(tmp_path)), hostile.sql(get_equivalent_sql(job))
        )
    assert len(list(tmp_path.glob("shared/*/checkpoint/progress/commits/[0-9]"))) > 1

"""Test that jobs that sample, cache, iterate or write are unaffected by stage recomputation."""

import time

import pytest

from tests.support.compare import assert_same_rows, to_rows
from tests.support.losses import losing_executors
from tickwright.plans import ingest, live, maintenance, market, statistics, summaries

# These jobs add non-deterministic columns: a random UUID and the current timestamp.
STAMPING_JOBS = (ingest.trade_detail_stream, summaries.trade_summary_stream)
JOBS = (
    *STAMPING_JOBS,
    ingest.detail_replay_to_topic,
    maintenance.detail_compaction,
    market.running_vwap,
    market.volume_bars,
    live.trade_dedup_stream,
    live.price_jump_alerts_stream,
    statistics.correlation_clusters,
)


def test_executor_loss_recomputes_completed_stage(spark):
    run_count = spark.sparkContext.accumulator(0)

    def count_runs(batches):
        run_count.add(1)
        yield from batches

    def delay_batches(batches):
        time.sleep(0.3)
        yield from batches

    df = spark.range(1000, numPartitions=1).mapInArrow(count_runs, "id long")
    df = df.repartition(2 * spark.sparkContext.defaultParallelism, "id")
    with losing_executors(spark):
        assert len(df.mapInArrow(delay_batches, "id long").collect()) == 1000
    assert run_count.value > 1


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unchanged_after_shuffle_and_cache_loss(
    spark, as_if_large, hostile, job
):
    nondeterministic_columns = (
        ("uuid", "ingest_timestamp") if job in STAMPING_JOBS else ()
    )
    with losing_executors(spark):
        recovered_rows = to_rows(
            job(spark, hostile.path).drop(*nondeterministic_columns)
        )
    assert recovered_rows
    assert_same_rows(
        recovered_rows, job(spark, hostile.path).drop(*nondeterministic_columns)
    )

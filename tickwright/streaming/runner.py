"""Helpers for starting streaming queries, assigning batch IDs and awaiting termination."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from threading import Event, Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickwright.functions.clock import format_interval
from tickwright.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from tickwright.storage.location import Location, generate_unique_name

Trigger = Mapping[str, Any]
BatchWriter = Callable[[DataFrame, str], None]

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
POLL_SECONDS = 0.05

_start_lock = Lock()


def processing_time_trigger(interval: timedelta) -> Trigger:
    """Return a trigger that starts a micro-batch every ``interval`` until the query is stopped."""
    return {"processingTime": format_interval(interval)}


ZERO_INTERVAL_TRIGGER: Trigger = processing_time_trigger(timedelta(0))
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def start_stream(
    df: DataFrame,
    write_batch: BatchWriter,
    checkpoint: Location,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` with each micro-batch and its batch ID.

    Batch IDs are stable across retries and unique across checkpoints, so batch 0 of a new
    checkpoint cannot be mistaken for a batch already committed to the target table.
    """
    stream_id = _get_stream_id(checkpoint)
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", (checkpoint / "progress").path)
        .trigger(**trigger)
        .foreachBatch(
            lambda batch_df, epoch_id: write_batch(
                batch_df, f"{stream_id}-{epoch_id:010d}"
            )
        )
    )
    # A query copies the session config on startup, so only one may start at a time.
    with _start_lock, settings(
        df.sparkSession, _get_stream_conf(df.sparkSession, mode)
    ):
        return writer.start()


def _get_stream_id(checkpoint: Location) -> str:
    if not (checkpoint / "stream-id").exists():
        checkpoint.create_file("stream-id", generate_unique_name())
    return (checkpoint / "stream-id").read_text()


def _get_stream_conf(spark: SparkSession, mode: str) -> dict[str, str]:
    # RocksDB lets state exceed the heap; changelog checkpointing uploads only each commit's changes.
    defaults = {
        STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return {
        **{key: spark.conf.get(key, None) or value for key, value in defaults.items()},
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
        # Only append mode emits output without new input. In other modes a no-data micro-batch
        # would advance the late-event watermark and make results timing-dependent.
        "spark.sql.streaming.noDataMicroBatches.enabled": str(mode == "append").lower(),
        # Merge session windows locally so a hot key shuffles sessions instead of individual rows.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }


def await_streams(
    queries: Sequence[StreamingQuery],
    until_all_end: bool = False,
    stop: Event | None = None,
) -> None:
    """Block until any query terminates (all, if ``until_all_end``) or ``stop`` is set.

    All of ``queries`` are stopped on exit, and a query failure is raised immediately. Other queries
    in the session are neither awaited nor stopped.
    """
    is_finished = all if until_all_end else any
    try:
        while not is_finished(
            [query.awaitTermination(POLL_SECONDS) for query in queries]
        ):
            if stop and stop.is_set():
                break
    finally:
        for query in queries:
            query.stop()


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with ``AVAILABLE_NOW_TRIGGER`` to finish."""
    await_streams([query])

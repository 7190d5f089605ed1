"""Tests for late data, updates and finalization of summary groups across micro-batches."""

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support.compare import MILLISECOND, to_rows
from tickwright.schemas import SUMMARY_SCHEMA, SUMMARY_GROUP_SCHEMA, TRADE_SCHEMA
from tickwright.storage.batch_table import BatchTable
from tickwright.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    drain,
)
from tickwright.streaming.summary import (
    LateDropLog,
    start_closed_groups_stream,
    start_summary_stream,
)

BASE = 1_700_000_000_000


class Feed:
    """Test stream of single-symbol trades with volume 1, sent as (ms after ``BASE``, price)."""

    def __init__(self, spark, folder):
        self._folder = folder / "feed"
        self._numbers = itertools.count()
        self._folder.mkdir()
        self.stream = spark.readStream.schema(TRADE_SCHEMA).parquet(str(self._folder))

    def send(self, *trades):
        rows = [
            dict(
                symbol="A",
                trade_timestamp=timestamp_at_offset(offset),
                price=price,
                volume=1.0,
            )
            for offset, price in trades
        ]
        staging_path = self._folder / "_draft"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TRADE_SCHEMA)), staging_path
        )
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")


def timestamp_at_offset(offset):
    return None if offset is None else (BASE + offset) * MILLISECOND


def read_means(table):
    rows = sorted(to_rows(table.read()), key=lambda row: row["price_volume_multiply"])
    return [(row["trade_timestamp"], row["price_volume_multiply"]) for row in rows]


def expected_means(updates):
    return [
        (timestamp_at_offset(offset), mean)
        for offset, mean in sorted(updates, key=lambda r: r[1])
    ]


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path)


def test_late_data_watermark_lags_one_batch_and_is_inclusive(spark, feed, folder):
    batches_and_updates = [
        ([(0, 1.0), (None, 5.0)], [(0, 1.0), (None, 5.0)]),
        ([(60_000, 7.0)], [(60_000, 7.0)]),
        ([(0, 100.0), (60_000, 9.0)], [(0, 50.5), (60_000, 8.0)]),
        ([(0, 100.0), (45_000, 2.0), (45_001, 4.0)], [(45_001, 4.0)]),
        ([(45_000, 8.0), (45_000, 9.0), (None, 7.0)], [(None, 6.0)]),
    ]
    summary = BatchTable(folder / "summary", SUMMARY_SCHEMA)
    expected = []
    query = start_summary_stream(
        feed.stream, summary, folder / "state", trigger=ZERO_INTERVAL_TRIGGER
    )
    drop_log = LateDropLog(query)
    try:
        for trades, updates in batches_and_updates:
            feed.send(*trades)
            query.processAllAvailable()
            expected += updates
            assert read_means(summary) == expected_means(expected)
        drop_log.poll()
    finally:
        query.stop()
    report = to_rows(drop_log.report(spark))
    assert [row["late_groups"] for row in report] == [0, 0, 0, 2, 1]
    assert [row["forgotten_groups"] for row in report] == [0, 0, 1, 0, 0]
    assert len({row["uuid"] for row in to_rows(summary.read())}) == len(expected)


def test_idle_restart_writes_nothing_and_new_checkpoint_reprocesses_input(feed, folder):
    summary = BatchTable(folder / "summary", SUMMARY_SCHEMA)
    feed.send((0, 1.0))
    for checkpoint, expected_batches in (("first", 1), ("first", 1), ("second", 2)):
        drain(
            start_summary_stream(
                feed.stream, summary, folder / checkpoint, trigger=AVAILABLE_NOW_TRIGGER
            )
        )
        assert len(summary.location.names()) == expected_batches


def test_open_groups_persist_across_runs_and_null_timestamps_hold_no_state(
    feed, folder
):
    sink = BatchTable(folder / "closed", SUMMARY_GROUP_SCHEMA)
    checkpoint = folder / "state"
    runs = [
        ([(0, 1.0), (1, 2.0), (15_000, 7.0), (None, 9.0)], [(0, 1.0)]),
        ([(1, 4.0), (15_001, 8.0)], [(0, 1.0), (1, 3.0)]),
    ]
    for trades, expected in runs:
        feed.send(*trades)
        query = start_closed_groups_stream(
            feed.stream, sink, checkpoint, trigger=AVAILABLE_NOW_TRIGGER
        )
        drain(query)
        assert read_means(sink) == expected_means(expected)
        assert query.lastProgress.stateOperators[0].numRowsTotal == 2

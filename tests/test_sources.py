"""Tests for topics, consumer start offsets, frame files, archives and column mappings."""

import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, expr, isnotnull

from tests.support import wire
from tests.support.compare import SECOND, assert_same_rows, to_rows
from tests.support.datasets import make_df
from tickwright.plans import ingest
from tickwright.schemas import DETAIL_SCHEMA, TRADE_SCHEMA, SchemaMismatchError
from tickwright.sources import archive
from tickwright.sources.frame_files import write_frames, read_frames
from tickwright.sources.mapping import TradeMapping, map_to_trades
from tickwright.sources.offsets import EARLIEST, LATEST, TopicConsumer
from tickwright.sources.topic import (
    RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_schema,
    to_kafka_schema,
)
from tickwright.storage.batch_table import BatchTable
from tickwright.streaming.detail import REJECTED_LINE_SCHEMA, FrameLoader
from tickwright.streaming.runner import AVAILABLE_NOW_TRIGGER, drain, start_stream

EPOCH = datetime.fromtimestamp(0, UTC)


def make_topic_log(spark, *append_seconds):
    """Build a single-partition topic log with offsets from 0 and the given append times."""
    rows = [
        {"partition_id": 0, "record_offset": offset, "appended_at": second * SECOND}
        for offset, second in enumerate(append_seconds)
    ]
    return make_df(spark, rows, RECORD_SCHEMA)


def offsets(records, positions):
    return sorted(row.record_offset for row in records.collect())


@pytest.mark.parametrize(
    "start, first_read",
    [(EARLIEST, [0, 1, 2]), (LATEST, []), (EPOCH + timedelta(seconds=5), [1, 2])],
)
def test_start_position_applies_only_until_offsets_are_saved(
    spark, folder, start, first_read
):
    assert (
        TopicConsumer(folder, start).consume(make_topic_log(spark, 1, 5, 3), offsets)
        == first_read
    )
    assert TopicConsumer(folder, start).consume(
        make_topic_log(spark, 1, 5, 3, 2), offsets
    ) == [3]


def test_offsets_are_not_saved_when_handler_fails(spark, folder):
    with pytest.raises(ZeroDivisionError):
        TopicConsumer(folder).consume(
            make_topic_log(spark, 1), lambda records, positions: 1 / 0
        )
    assert not TopicConsumer(folder).has_saved_offsets()


def make_message_df(spark, text):
    return spark.sql(f"SELECT binary('{text}') AS payload, map('id', '7') AS headers")


def test_stream_from_latest_reads_records_sent_while_stopped(spark, folder):
    topic = FolderTopic(folder / "topic", LATEST)
    sink = BatchTable(folder / "seen", RECORD_SCHEMA)
    for text in ("before", "meanwhile"):
        topic.send(make_message_df(spark, text), text)
        drain(
            start_stream(
                topic.stream(folder),
                sink.append,
                folder / "state",
                AVAILABLE_NOW_TRIGGER,
            )
        )
    assert [(row.record_key, row.payload) for row in sink.read().collect()] == [
        (None, b"meanwhile")
    ]


def test_offsets_keep_increasing_after_old_batches_expire(spark, folder):
    topic, max_offset = FolderTopic(folder), -1
    for label in "abc":
        topic.send(make_message_df(spark, label), label)
        assert max_offset < (max_offset := topic.read().first().record_offset)
        (folder / f"batch-{label}").remove()


@pytest.mark.parametrize("per_message", [100, 1000])
def test_arrow_batch_size_stays_bounded_for_larger_messages(spark, folder, per_message):
    @arrow_udf("binary")
    def batch_size(messages: pa.Array) -> pa.Array:
        return pa.repeat(str(messages.nbytes).encode(), len(messages))

    trade_expr = "struct(1D AS p, repeat('S', 20) AS s, id AS t, 1D AS v)"
    payload = batch_size(
        expr(f"struct(array_repeat({trade_expr}, {per_message}) AS data)")
    )
    df = spark.range(2000, numPartitions=1)
    topic = FolderTopic(folder)
    topic.send(
        df.select(payload.alias("payload"), expr("map('id', '7') AS headers")), "all"
    )
    sizes = [int(row.payload) for row in topic.read().collect()]
    assert len(sizes) == 2000 and max(sizes) < 3 << 20


def test_kafka_reader_options_include_start_position_and_user_options(spark):
    topic = KafkaTopic(spark, "host:1", "t", options={"maxOffsetsPerTrigger": "9"})
    assert topic.reader_options() == {
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "t",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
        "includeHeaders": "true",
    }
    options = KafkaTopic(
        spark, "host:1", "t", EPOCH + timedelta(seconds=2)
    ).reader_options()
    assert options["startingTimestamp"] == "2000" and "startingOffsets" not in options


def test_messages_round_trip_through_kafka_schema(spark):
    sent_df = to_kafka_schema(make_message_df(spark, "text"))
    received_df = sent_df.selectExpr(
        "value",
        "concat(array(struct('id' AS key, binary('earlier') AS value)), headers) AS headers",
        "binary(null) AS key",
        "3 AS partition",
        "4L AS offset",
        "timestamp_micros(5) AS timestamp",
    )
    expected = dict(zip(RECORD_SCHEMA.names, (3, 4, None, b"text", 5, [("id", "7")])))
    assert to_rows(from_kafka_schema(received_df)) == [expected]


def test_frame_loader_writes_trades_and_quarantines_invalid_frames(
    spark, hostile, folder
):
    write_frames(hostile.frame(spark, "feed_messages"), folder / "landed")
    loader = FrameLoader(
        BatchTable(folder / "detail", DETAIL_SCHEMA),
        BatchTable(folder / "refused", REJECTED_LINE_SCHEMA),
    )
    frames = read_frames(folder / "landed", streaming=True)
    drain(loader.start(frames, folder / "state", AVAILABLE_NOW_TRIGGER))
    messages = [
        wire.parse_frame(row["payload"]) for row in hostile.rows("feed_messages")
    ]
    trades = [trade for parsed in messages for trade in wire.extract_trades(parsed)]
    assert_same_rows(loader.detail.read().select(*TRADE_SCHEMA.names), trades)
    frames = zip(hostile.rows("feed_messages"), messages)
    rejected = [
        {"payload": frame["payload"]} for frame, parsed in frames if parsed is None
    ]
    assert_same_rows(
        loader.quarantine.read().dropna(subset="rejection").select("payload"), rejected
    )


def test_arbitrary_text_round_trips_through_frame_files(spark, folder):
    payloads = ["\ufeff{}", None, "", "a\tb", "a\r\nb\n", '\x1e["a"]', "\\n"]
    frames_df = spark.createDataFrame(zip(payloads), "payload string").coalesce(1)
    write_frames(frames_df, folder / "landed")
    assert_same_rows(read_frames(folder / "landed").select("payload"), frames_df)


def parse_csv_fields(text):
    """Split a CSV record into fields, or return None if its quoting is malformed."""
    fields, state = [""], "start"
    transitions = {
        "start": {'"': "quoted", ",": "start", "other": "bare"},
        "bare": {",": "start", "other": "bare"},
        "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start"},
    }
    for char in text:
        prev_state = state
        state = transitions[state].get(char if char in '",' else "other")
        if state is None:
            return None
        if state == "start":
            fields.append("")
        elif char != '"' or prev_state == "closed":
            fields[-1] += char
    return None if state == "quoted" else fields


def archived_trade(line):
    try:
        time_str, ticker, size, price, flags = parse_csv_fields(line["line_text"])
        trade_time = datetime.strptime(time_str, "%Y-%m-%dT%H:%M:%S.%f%z")
    except (TypeError, ValueError):
        return None
    is_valid = (
        re.sub("[0-9]", "0", time_str[19:]) in (".000Z", ".000+00:00", ".000-00:00")
        and ticker.strip(" ")
        and all(
            re.sub("[0-9]+", "0", number) in ("0", "0.0") for number in (size, price)
        )
        and float(price) > 0
    )
    return is_valid and {
        "line_id": line["line_id"],
        "trade_conditions": flags.split(",") if flags else None,
        "price": float(price),
        "symbol": ticker.strip(" ").upper(),
        "trade_timestamp": (trade_time - EPOCH) // timedelta(microseconds=1),
        "volume": float(size),
    }


def test_valid_archive_lines_are_loaded(spark, data):
    expected = list(filter(None, map(archived_trade, data.rows("archive_lines"))))
    assert_same_rows(ingest.archive_csv_load(spark, data.path), expected)


def test_invalid_non_empty_archive_lines_are_quarantined(spark, hostile, folder):
    _, quarantine_df = archive.load_lines(
        hostile.frame(spark, "archive_lines"), folder / "loaded"
    )
    expected = [
        line
        for line in hostile.rows("archive_lines")
        if line["line_text"] not in (None, "", archive.HEADER)
        and not archived_trade(line)
    ]
    assert_same_rows(
        quarantine_df.filter(isnotnull("rejection")).drop("rejection"), expected
    )


def test_mapping_reads_integers_as_epoch_millis_and_rejects_invalid_columns(spark):
    df = spark.sql("SELECT 'A' AS name, 2 AS cost, 1500L AS at")
    assert to_rows(map_to_trades(df, TradeMapping("name", "cost", "cost", "at"))) == [
        {"symbol": "A", "price": 2.0, "volume": 2.0, "trade_timestamp": 1_500_000}
    ]
    with pytest.raises(SchemaMismatchError, match="amount"):
        map_to_trades(df, TradeMapping("name", "cost", "amount", "at"))
    with pytest.raises(SchemaMismatchError, match="not a time"):
        map_to_trades(df, TradeMapping("name", "cost", "cost", "name"))

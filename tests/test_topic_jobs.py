"""Tests for jobs that read or write binary records, using an independent reference codec."""

from operator import itemgetter

from tests.support import plain, wire
from tests.support.compare import (
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    assert_same_rows,
    to_rows,
)
from tickwright.plans import ingest, quality, summaries
from tickwright.schemas import TRADE_SCHEMA
from tickwright.streaming.detail import DEAD_LETTER_SCHEMA
from tickwright.streaming.summary import RECORD_METADATA_SCHEMA


def without_stamps(df):
    rows = to_rows(df)
    uuids = {row.pop("uuid") for row in rows}
    assert len(uuids) == len(rows) and all(len(uuid) == 36 for uuid in uuids)
    assert all([row.pop("ingest_timestamp") for row in rows])
    return rows


def test_producer_writes_one_record_per_accepted_frame(spark, data):
    expected = [
        {
            "message_id": frame["message_id"],
            "payload_hex": wire.encode(message).hex().upper(),
        }
        for frame in data.rows("feed_messages")
        if (message := wire.parse_frame(frame["payload"]))
    ]
    assert_same_rows(ingest.feed_to_topic(spark, data.path), expected)


def test_detail_stream_stores_every_trade(spark, data):
    actual = without_stamps(ingest.trade_detail_stream(spark, data.path))
    assert_same_rows(actual, plain.topic_trades(data.rows("topic_records")))


def test_detail_stream_recovers_from_crash_between_write_and_commit(spark, data):
    actual = without_stamps(ingest.trade_detail_restart(spark, data.path))
    assert_same_rows(actual, plain.topic_trades(data.rows("topic_records")))


def test_summary_stream_stores_mean_per_group(spark, data):
    actual = without_stamps(summaries.trade_summary_stream(spark, data.path))
    assert_same_rows(
        actual, [plain.summary_row(group) for group in plain.summary_groups(data)]
    )


def test_summary_state_is_restored_after_restart(spark, data):
    groups = plain.summary_groups(data)
    expected = [plain.summary_row(group, trade_count=len(group)) for group in groups]
    assert_same_rows(summaries.trade_summary_restart(spark, data.path), expected)


def test_changelog_drops_trades_behind_watermark_from_two_batches_earlier(spark, data):
    changelog_df = summaries.summary_changelog_late_drop(spark, data.path)
    assert_same_rows(changelog_df, plain.expected_changelog(data))


def test_application_populates_detail_and_summary_tables(spark, data):
    expected = []
    by_symbol = plain.group_by(
        plain.summary_groups(data), lambda group: group[0]["symbol"]
    )
    for symbol, groups in by_symbol.items():
        means = [plain.summary_row(group)["price_volume_multiply"] for group in groups]
        means = [mean for mean in means if mean is not None]
        expected.append(
            {
                "symbol": symbol,
                "detail_rows": sum(map(len, groups)),
                "summary_groups": len(groups),
                "mean_total": sum(means) if means else None,
            }
        )
    assert_same_rows(ingest.detail_and_summary_app(spark, data.path), expected)


def test_decode_status_is_reported_for_every_record(spark, data):
    expected = []
    for record in data.rows("topic_records"):
        payload = record["payload"]
        message = wire.decode(record["payload"])
        fields = dict(
            status="undecodable", message_type=None, trade_count=None, null_trades=None
        )
        if message:
            elements = message["data"] or []
            fields = {
                "status": (
                    "ok"
                    if elements
                    else "no_data" if message["data"] is None else "empty"
                ),
                "message_type": message["type"],
                "trade_count": len(elements),
                "null_trades": elements.count(None),
            }
        fields["payload_bytes"] = None if payload is None else len(payload)
        expected.append(
            plain.select_fields(record, "partition_id", "record_offset", **fields)
        )
    assert_same_rows(ingest.topic_decode_status(spark, data.path), expected)


def test_consumer_starts_one_hour_before_latest_record(spark, data):
    records = data.rows("topic_records")
    start_time = max((record["appended_at"] for record in records), default=0) - HOUR
    expected = []
    for partition, partition_log in plain.group_by(
        records, itemgetter("partition_id")
    ).items():
        recent_offsets = (
            r["record_offset"] for r in partition_log if r["appended_at"] >= start_time
        )
        start = min(recent_offsets, default=None)
        consumed = [
            r
            for r in partition_log
            if start is not None and r["record_offset"] >= start
        ]
        expected.append(
            {
                "partition_id": partition,
                "start_offset": start,
                "next_offset": max(r["record_offset"] for r in partition_log) + 1,
                "record_count": len(consumed),
                "skipped_records": len(partition_log) - len(consumed),
                "trade_count": len(plain.topic_trades(consumed)),
            }
        )
    assert_same_rows(ingest.topic_start_from_time(spark, data.path), expected)


def test_throughput_counts_every_record_once(spark, data):
    by_minute = plain.group_by(
        data.rows("topic_records"), lambda r: r["appended_at"] // MINUTE
    )
    expected = [
        {
            "minute_start": minute * MINUTE,
            "partition_id": partition,
            "record_count": len(partition_log),
            "undecodable_records": sum(
                wire.decode(r["payload"]) is None for r in partition_log
            ),
            "payload_bytes": sum(len(r["payload"] or b"") for r in partition_log),
            "trade_count": len(plain.topic_trades(partition_log)),
            "record_share": len(partition_log) / len(records),
        }
        for minute, records in by_minute.items()
        for partition, partition_log in plain.group_by(
            records, itemgetter("partition_id")
        ).items()
    ]
    assert_same_rows(quality.topic_throughput(spark, data.path), expected)


def test_replay_chunks_each_batch_into_messages_of_100_trades(spark, data):
    def to_wire_trade(row):
        c, p, s, t, v = itemgetter(*TRADE_SCHEMA.names)(row)
        return {"c": c, "p": p, "s": s, "t": t and t // MILLISECOND, "v": v}

    trades = {row["uuid"]: row for row in data.rows("trades")}.values()
    expected = []
    for ingest_timestamp, batch in plain.group_by(
        trades, itemgetter("ingest_timestamp")
    ).items():
        batch.sort(
            key=lambda row: (
                row["trade_timestamp"] is not None,
                *plain.TRADE_ORDER(row),
            )
        )
        for start in range(0, len(batch), 100):
            elements = [to_wire_trade(row) for row in batch[start : start + 100]]
            expected.append(
                {
                    "ingest_timestamp": ingest_timestamp,
                    "message_no": start // 100 + 1,
                    "trade_count": len(elements),
                    "payload_hex": wire.encode({"data": elements, "type": "trade"})
                    .hex()
                    .upper(),
                }
            )
    assert_same_rows(ingest.detail_replay_to_topic(spark, data.path), expected)


def test_future_trades_are_quarantined_and_do_not_advance_watermark(
    spark, data, side_table
):
    batches = plain.group_by(
        data.rows("misdated_records"), lambda r: r["appended_at"] // HOUR
    )
    tables = {"summary": [], "quarantine": []}
    batch_event_times = []
    for hour in sorted(batches):
        max_event_time = max(
            (ts for batch in batch_event_times[:-1] for ts in batch), default=None
        )
        batch_event_times.append([])
        for record in batches[hour]:
            for trade in plain.topic_trades([record]):
                ts = trade["trade_timestamp"]
                if ts is not None and ts > record["appended_at"] + 15 * SECOND:
                    tables["quarantine"].append(
                        trade
                        | plain.select_fields(record, *RECORD_METADATA_SCHEMA.names)
                    )
                elif None in (ts, max_event_time) or ts > max_event_time - 15 * SECOND:
                    tables["summary"].append(trade)
                    batch_event_times[-1] += [] if ts is None else [ts]
    expected = [
        plain.summary_row(group, stored_in=name, trade_count=len(group))
        for name, trades in tables.items()
        for group in plain.group_by(trades, plain.SUMMARY_KEY).values()
    ]
    assert_same_rows(summaries.summary_future_trade_guard(spark, data.path), expected)
    if tables["quarantine"]:
        assert_same_rows(side_table("*/future_trades"), tables["quarantine"])


def test_jobs_write_rejected_records_to_side_tables(spark, hostile, side_table):
    ingest.trade_detail_stream(spark, hostile.path)
    undecodable = [
        r for r in hostile.rows("topic_records") if wire.decode(r["payload"]) is None
    ]
    dead_letters = [
        plain.select_fields(record, *DEAD_LETTER_SCHEMA.names) for record in undecodable
    ]
    assert_same_rows(side_table("*/dead_letters"), dead_letters)

    ingest.producer_app(spark, hostile.path)
    invalid_frames = [
        f for f in hostile.rows("feed_messages") if not wire.parse_frame(f["payload"])
    ]
    rejected_df = (
        side_table("*/rejected_frames").dropna(subset="rejection").select("payload")
    )
    assert_same_rows(
        rejected_df, [plain.select_fields(frame, "payload") for frame in invalid_frames]
    )
    malformed_df = side_table("*/reports/*/malformed_lists")
    assert sorted(row.connection_id for row in malformed_df.collect()) == list(
        range(6, 16)
    )

"""Lenient parsing recovers trades from rejected frames exactly once."""

import json
import math
import re
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.support import wire
from tests.support.compare import assert_same_rows
from tickwright.maintenance.recovery import FrameRecovery
from tickwright.operators.frames import parse_frames
from tickwright.plans import ingest
from tickwright.schemas import DETAIL_SCHEMA
from tickwright.storage.batch_table import BatchTable


def extract_elements(payload):
    try:
        frame = json.loads(payload or "", parse_float=Decimal, parse_constant=int)
    except ValueError:
        return []
    data = frame.get("data") if type(frame) is dict else None
    return {dict: [data], list: data}.get(type(data), [])


def repair_trade(element):
    trade = {key: element.get(key) for key in "cpstv"}
    for key in "pv":
        if re.fullmatch(
            r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", str(trade[key])
        ):
            trade[key] = float(trade[key])
    return (
        trade | {"t": math.floor(trade["t"])} if type(trade["t"]) is Decimal else trade
    )


def expected_recovered_trades(data):
    return [
        {"message_id": frame["message_id"], "element_position": position, **trade}
        for frame in data.rows("feed_messages")
        if not wire.parse_frame(frame["payload"])
        for position, element in enumerate(extract_elements(frame["payload"]), start=1)
        if type(element) is dict and wire.trade_matches_schema(repair_trade(element))
        for trade in wire.extract_trades({"data": [repair_trade(element)]})
    ]


def test_recovers_all_trades_accepted_by_lenient_parsing(spark, data):
    assert_same_rows(
        ingest.rejected_frame_recovery(spark, data.path),
        expected_recovered_trades(data),
    )


def test_recovery_resumes_after_interruption_and_is_idempotent(spark, hostile, folder):
    def failing_append(rows, label):
        raise InterruptedError

    quarantine_df = parse_frames(hostile.frame(spark, "feed_messages")).dropna(
        subset="rejection"
    )
    subset_df = quarantine_df.filter("message_id % 2 = 0")
    with pytest.raises(InterruptedError):
        FrameRecovery(folder, SimpleNamespace(append=failing_append)).run(subset_df)
    detail = BatchTable(folder / "detail", DETAIL_SCHEMA)
    recovery = FrameRecovery(folder, detail)
    for _ in range(2):
        recovery.run(quarantine_df)
        assert detail.read().count() == len(expected_recovered_trades(hostile)) > 0

    reasons = {row.lost: row.reason for row in recovery.losses().collect()}
    assert (
        reasons['{"data":[{"p":1.5'] == "not_an_object"
        and reasons['{"p":"01"}'] == "wrong_type"
    )
    assert (
        reasons['{"type":"ping"}'] == "no_elements"
        and reasons["1"] == "element_not_an_object"
    )
    processed_df = (
        recovery.losses()
        .select("message_id")
        .union(recovery.origins().select("message_id"))
    )
    assert_same_rows(processed_df.distinct(), quarantine_df.select("message_id"))

"""Test the vectorized Avro codec against the row-by-row reference implementation.

The corrupt payloads are synthetic test data.
"""

import json
import math
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_type

from tests.support import wire
from tests.support.compare import to_rows
from tickwright.functions import avro_writer
from tickwright.functions.avro import (
    ArrowCodec,
    NativeCodec,
    get_codec,
    has_avro_package,
)
from tickwright.schemas import Envelope

ENVELOPE = Envelope.load()
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)

TEXTS = st.none() | st.text(max_size=70)
NUMBERS = st.none() | st.floats(allow_nan=False)
TRADES = st.fixed_dictionaries(
    {
        "c": st.none() | st.lists(TEXTS, max_size=4),
        "p": NUMBERS,
        "s": TEXTS,
        "t": st.none() | st.integers(-(2**63), 2**63 - 1),
        "v": NUMBERS,
    }
)
MESSAGES = st.fixed_dictionaries(
    {"data": st.none() | st.lists(st.none() | TRADES, max_size=5), "type": TEXTS}
)


def encode_messages(messages):
    column = pa.array(messages, to_arrow_type(ENVELOPE.struct))
    return avro_writer.encode(column, ENVELOPE.avro).to_pylist()


def make_message(repeat_count, condition_count=2):
    trade = {
        "c": ["é"] * condition_count,
        "p": 1.5,
        "s": "A",
        "t": 1_700_000_000_123,
        "v": 0.0,
    }
    return {"data": [trade, None, wire.NULL_TRADE] * repeat_count, "type": "trade"}


def test_encode_canonicalizes_nan_and_preserves_negative_zero():
    noncanonical_nan = struct.unpack("<d", bytes.fromhex("010000000000F8FF"))[0]
    prices = (math.nan, noncanonical_nan, -0.0)
    payloads = encode_messages(
        [{"data": [{**wire.NULL_TRADE, "p": price}]} for price in prices]
    )
    assert [p[5:13].hex() for p in payloads] == ["000000000000f87f"] * 2 + [
        "0000000000000080"
    ]


def test_custom_schema_file_changes_wire_format(spark, tmp_path):
    fields = [
        {"name": "sequence", "type": "long"},
        {"name": "note", "type": ["null", "string"]},
    ]
    schema_file = tmp_path / "other.avsc"
    schema_file.write_text(
        json.dumps({"type": "record", "name": "Other", "fields": fields})
    )
    codec = get_codec(spark, Envelope.load(str(schema_file)))
    message = F.struct(col("id").alias("sequence"), lit("x").alias("note"))
    payload_df = spark.range(-1, 0).select(codec.encode(message).alias("payload"))
    assert to_rows(payload_df.withColumn("message", codec.decode(col("payload")))) == [
        {"payload": b"\x01\x02\x02x", "message": {"sequence": -1, "note": "x"}}
    ]


def test_rejects_unsupported_schema_types():
    with pytest.raises(ValueError, match="bytes"):
        Envelope(
            '{"type": "record", "fields": [{"name": "a", "type": "bytes"}]}'
        ).struct


def test_arrow_codec_matches_native_codec(spark, typical):
    if not has_avro_package(spark):
        pytest.skip("needs Spark's Avro package")
    payload = col("payload")
    native = NativeCodec(ENVELOPE).decode(payload)
    arrow = ArrowCodec(ENVELOPE).decode(payload)
    assert (
        typical.frame(spark, "topic_records").where(~native.eqNullSafe(arrow)).isEmpty()
    )

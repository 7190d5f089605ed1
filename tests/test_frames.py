"""Test that frame validation matches Python's JSON parser plus a reference schema check.

The malformed frames are synthetic test data.
"""

import json

from pyspark.sql.functions import col

from tests.support import wire
from tests.support.compare import to_rows
from tests.support.datasets import make_df
from tickwright.functions.strict_json import (
    matches_schema_fast_path,
    normalize_json_shape,
)
from tickwright.operators.frames import parse_frames
from tickwright.schemas import STRING, Envelope, build_schema

VALID_FRAME = '{"data":[{"c":["1",null],"p":1.5e-3,"s":",A:1","t":170,"v":20},null],"type":"trade"}'
DUPLICATE_FIELDS = [
    '"p":1,"p":2',
    '"p":"x","p":2',
    '"p":2,"p":"x"',
    '"p":{"v":[3]},"t":1,"p":null',
]


def make_payload_df(spark, payloads):
    return make_df(
        spark, [{"payload": text} for text in payloads], build_schema(payload=STRING)
    )


def single_edit_variants(text):
    """Return variants with one character deleted, inserted or replaced at each position."""
    characters = ["", *'{}[]:,"\\ \t\n01.-+eEx\x00é']
    splits = [
        (text[:index], text[index + skip :])
        for index in range(len(text) + 1)
        for skip in (0, 1)
    ]
    return sorted(
        {prefix + char + suffix for prefix, suffix in splits for char in characters}
    )


def test_single_edit_variants_match_reference_parser(spark):
    for row in to_rows(
        parse_frames(make_payload_df(spark, single_edit_variants(VALID_FRAME)))
    ):
        assert row["message"] == wire.parse_frame(row["payload"]), row
        assert (row["message"] is None) == (row["rejection"] is not None)


def test_duplicate_keys_use_last_value(spark):
    payloads = [
        f'{{"data":[{{{fields}}},{{"v":1}}],"type":"trade"}}'
        for fields in DUPLICATE_FIELDS
    ]
    payloads += [
        f'{{"data":{first_value},"type":7,"data":[{{}}],"type":"a"}}'
        for first_value in ([], [1], 5, {})
    ]
    for row in to_rows(parse_frames(make_payload_df(spark, payloads))):
        assert row["message"] == wire.parse_frame(row["payload"]), row


def value_types(value):
    if isinstance(value, dict):
        return {key: value_types(item) for key, item in value.items()}
    return (
        [value_types(item) for item in value]
        if isinstance(value, list)
        else type(value)
    )


def test_shape_normalization_reduces_cardinality_and_preserves_keys_and_types(spark):
    payload = col("payload")
    schema = Envelope.load().struct
    fast_path_df = make_payload_df(spark, single_edit_variants(VALID_FRAME)).filter(
        matches_schema_fast_path(payload, schema)
    )
    pairs = fast_path_df.select(
        payload, normalize_json_shape(payload, schema)
    ).collect()
    assert len({shape for _, shape in pairs}) < len(pairs) / 10
    for pair in pairs:
        original_types, shape_types = (
            value_types(json.loads(text, parse_int=float)) for text in pair
        )
        assert original_types == shape_types, pair


def test_invalid_frames_report_rejection_reason(spark):
    expected_reasons = {
        None: "no_payload",
        '{"data":': "not_json",
        "[]": "not_an_object",
        '{"type":"ping"}': "ping",
        '{"type":"error","msg":"slow down"}': "error",
        '{"type":"trade"}': "missing_key",
        '{"data":[{"p":"1"}],"type":"trade"}': "wrong_type",
        VALID_FRAME.replace("20}", "2" * 1100 + "}"): "beyond_parser_limits",
        VALID_FRAME.replace('"c"', f'"{"c" * 60_000}"'): "beyond_parser_limits",
        VALID_FRAME.replace(
            '"c"', f'"x":{"[" * 1100}{"]" * 1100},"c"'
        ): "beyond_parser_limits",
        VALID_FRAME.replace(
            '"c"', f'"x":{"[[]," * 1100}0{"]" * 1100},"c"'
        ): "beyond_parser_limits",
        VALID_FRAME.replace(",A:1", "[" * 1100)[:-1]: "not_json",
    }
    parsed_df = parse_frames(make_payload_df(spark, expected_reasons))
    assert dict(parsed_df.select("payload", "rejection").collect()) == expected_reasons

"""Parse and validate text frames from the trade feed, recording a reason for each rejection."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, isnull, try_variant_get, when

from tickwright.functions.evaluation import pushdown_barrier
from tickwright.functions.strict_json import (
    beyond_parser_limits,
    matches_type,
    is_object,
    get_member,
    matches_schema_fast_path,
    with_parsed_json,
)
from tickwright.schemas import Envelope

# Frame types that carry no data: keep-alives and error messages.
PING = "ping"
ERROR = "error"


def parse_frames(frames: DataFrame, envelope: Envelope | None = None) -> DataFrame:
    """Add the parsed ``message`` for accepted frames and a ``rejection`` reason for the rest.

    A frame is accepted if its ``payload`` is a JSON object with every envelope key and values of
    the declared types. A type mismatch in any trade rejects the whole frame. Unknown keys are
    dropped, and duplicate keys resolve to their last value.
    """
    schema = (envelope or Envelope.load()).struct
    document = col("_document")
    has_missing_key = reduce(
        or_, (get_member(document, name).isNull() for name in schema.names)
    )
    frame_type = try_variant_get(document, "$.type", "string")
    rejection = (
        when(isnull("payload"), "no_payload")
        .when(isnull("_doubtful"), None)
        .when(
            document.isNull() & beyond_parser_limits(col("payload")),
            "beyond_parser_limits",
        )
        .when(document.isNull(), "not_json")
        .when(~is_object(document), "not_an_object")
        .when(~has_missing_key & matches_type(document, schema), None)
        .when(frame_type.isin(PING, ERROR), frame_type)
        .when(has_missing_key, "missing_key")
        .otherwise("wrong_type")
    )
    slow_path_payload = when(
        ~matches_schema_fast_path(col("payload"), schema), col("payload")
    )
    prechecked = frames.withColumn("_doubtful", pushdown_barrier(slow_path_payload))
    return (
        with_parsed_json(prechecked, "_doubtful", "_document")
        .withColumn("rejection", pushdown_barrier(rejection))
        .withColumn("message", when(isnull("rejection"), from_json("payload", schema)))
        .drop("_doubtful", "_document")
    )

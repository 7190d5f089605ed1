"""Column expressions that encode and decode Avro envelopes.

The default codec uses an Arrow UDF, so jobs run on a plain PySpark install. An envelope can opt in
to Spark's native Avro functions, which require spark-avro and validate strings less strictly.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    lit,
    startswith,
    when,
)
from pyspark.sql.avro.functions import from_avro, to_avro

from tickwright.functions import avro_reader, avro_writer
from tickwright.schemas import BINARY, Envelope


@dataclass(frozen=True)
class NativeCodec:
    """Avro codec that runs on the JVM."""

    envelope: Envelope

    def encode(self, message: Column) -> Column:
        """Encode an envelope struct as Avro bytes."""
        return to_avro(message, self.envelope.avro_json)

    def decode(self, payload: Column) -> Column:
        """Decode the envelope at the start of a payload, or return null if it is malformed."""
        message = from_avro(payload, self.envelope.avro_json, {"mode": "PERMISSIVE"})
        # A failed decode has all fields null, as does a valid message of one zero byte per field.
        fields = self.envelope.struct.names
        has_value = array_contains(
            array(*(message[f].isNotNull() for f in fields)), True
        )
        return when(has_value | startswith(payload, lit(bytes(len(fields)))), message)


@dataclass(frozen=True)
class ArrowCodec:
    """Avro codec that processes Arrow batches with vectorized operations."""

    envelope: Envelope

    def encode(self, message: Column) -> Column:
        """Encode an envelope struct as Avro bytes."""
        schema = self.envelope.avro

        @arrow_udf(BINARY)
        def encode_envelopes(messages: pa.Array) -> pa.Array:
            return avro_writer.encode(messages, schema)

        return encode_envelopes(message)

    def decode(self, payload: Column) -> Column:
        """Decode the envelope at the start of a payload, or return null if it is malformed."""
        schema = self.envelope.avro

        @arrow_udf(self.envelope.struct)
        def decode_envelopes(payloads: pa.Array) -> pa.Array:
            return avro_reader.decode(payloads, schema)

        # Mark as nondeterministic, or the optimizer decodes again for each filter on the result.
        return decode_envelopes.asNondeterministic()(payload)


def has_avro_package(spark: SparkSession) -> bool:
    """Check whether the session can run ``from_avro`` and ``to_avro``."""
    try:
        spark.range(0).select(to_avro("id"))
    except AnalysisException:
        return False
    return True


def get_codec(
    spark: SparkSession, envelope: Envelope | None = None
) -> NativeCodec | ArrowCodec:
    """Return the codec configured for an envelope."""
    if not (envelope and envelope.native_codec):
        return ArrowCodec(envelope or Envelope.load())
    if not has_avro_package(spark):
        raise RuntimeError(
            "the native codec needs the package org.apache.spark:spark-avro"
        )
    return NativeCodec(envelope)

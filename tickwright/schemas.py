"""Message and table schemas, and schema validation helpers."""

import json
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema of nullable columns; ``columns`` override base columns of the same name."""
    inherited = {field.name: field.dataType for base in bases for field in base}
    return StructType(
        [StructField(*column) for column in (inherited | columns).items()]
    )


TRADE_SCHEMA = build_schema(
    trade_conditions=ArrayType(STRING),
    price=DOUBLE,
    symbol=STRING,
    trade_timestamp=TIMESTAMP,
    volume=DOUBLE,
)
INGEST_METADATA_SCHEMA = build_schema(uuid=STRING, ingest_timestamp=TIMESTAMP)
DETAIL_SCHEMA = build_schema(TRADE_SCHEMA, INGEST_METADATA_SCHEMA)
VARIANT_DETAIL_SCHEMA = build_schema(DETAIL_SCHEMA, trade_conditions=VARIANT)
SUMMARY_GROUP_SCHEMA = build_schema(
    symbol=STRING, trade_timestamp=TIMESTAMP, price_volume_multiply=DOUBLE
)
SUMMARY_SCHEMA = build_schema(SUMMARY_GROUP_SCHEMA, INGEST_METADATA_SCHEMA)


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or stored table does not match the expected schema."""


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise unless both schemas have the same column names and types, in any order.

    A column declared as variant accepts any type.
    """
    if sorted(actual.names) != sorted(expected.names):
        raise SchemaMismatchError(
            f"expected columns {expected.names}, got {actual.names}"
        )
    for field in expected:
        expected_type = field.dataType.simpleString()
        actual_type = actual[field.name].dataType.simpleString()
        if expected_type != actual_type and field.dataType != VARIANT:
            raise SchemaMismatchError(
                f"column {field.name} must be {expected_type}, got {actual_type}"
            )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema``, cast variant columns and reorder the columns by name."""
    check_schema(df.schema, schema)
    variant_casts = {
        f.name: col(f.name).cast(VARIANT) for f in schema if f.dataType == VARIANT
    }
    return df.select(*(variant_casts.get(name, name) for name in schema.names))


@dataclass(frozen=True)
class Envelope:
    """The schema of a feed message, shared by its JSON and binary encodings."""

    avro_json: str
    native_codec: bool = False

    @classmethod
    def load(cls, path: str | None = None, native_codec: bool = False) -> "Envelope":
        """Read an Avro schema file, defaulting to the one shipped with the package."""
        source = Path(path) if path else resources.files(__package__) / "envelope.avsc"
        return cls(source.read_text(encoding="utf-8"), native_codec)

    @property
    def avro(self) -> dict[str, Any]:
        return json.loads(self.avro_json)

    @property
    def struct(self) -> StructType:
        return _avro_to_spark_type(self.avro)


def _avro_to_spark_type(avro_type: Any) -> DataType:
    match avro_type:
        case "string":
            return STRING
        case "double":
            return DOUBLE
        case "long":
            return LONG
        case ["null", inner]:
            return _avro_to_spark_type(inner)
        case {"type": "array", "items": items}:
            return ArrayType(_avro_to_spark_type(items))
        case {"type": "record", "fields": fields}:
            return build_schema(
                **{
                    field["name"]: _avro_to_spark_type(field["type"])
                    for field in fields
                }
            )
    raise ValueError(f"an envelope cannot hold the Avro type {avro_type!r}")

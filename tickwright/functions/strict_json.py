"""Strict JSON validation on the JVM.

``from_json`` is lenient: it coerces numbers to strings, ignores trailing content and cannot
distinguish a missing key from a null value. Variant values preserve those differences.
"""

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    expr,
    forall,
    is_variant_null,
    lit,
    regexp_replace,
    schema_of_variant,
    split,
    substring,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from tickwright.functions.evaluation import pushdown_barrier

# Patterns for simple scalar literals: no escapes, and few enough digits to avoid overflow.
_PLAIN_INTEGER = r"-?(?:0|[1-9]\d{0,17}+)"
_PLAIN_NUMBER = rf"{_PLAIN_INTEGER}(?:\.\d{{1,30}}+)?+(?:[eE][+-]?\d{{1,2}}+)?+"
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
# The parser allows 1,000 nesting levels, and ``with_parsed_json`` uses one of them.
_PARSER_DEPTH_LIMIT = 1000


def with_parsed_json(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a variant column of parsed JSON, which is null unless the input is exactly one value.

    The text is wrapped in an array with its own hash appended as a sentinel: the hash is the second
    element only if the text was one complete value. Duplicate keys keep their last value. Spark
    reads that setting each time the result is evaluated, so it is left enabled on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = xxhash64(input_col)
    wrapped = concat(lit("["), input_col, lit(","), sentinel.cast("string"), lit("]"))
    parsed_df = df.withColumn(output_col, pushdown_barrier(try_parse_json(wrapped)))
    is_valid = try_variant_get(output_col, "$[1]", "bigint") == sentinel
    return parsed_df.withColumn(
        output_col, when(is_valid, try_variant_get(output_col, "$[0]", "variant"))
    )


def beyond_parser_limits(text: Column) -> Column:
    """Check whether text, valid JSON or not, exceeds Spark's number, key or nesting limits."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        step = (
            when(depth >= _PARSER_DEPTH_LIMIT, 0)
            .when(bracket.isin("[", "{"), 1)
            .otherwise(-1)
        )
        return depth + step

    brackets = regexp_replace(text, r'"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', "")
    too_deep = (
        aggregate(split(brackets, ""), lit(0), update_depth) >= _PARSER_DEPTH_LIMIT
    )
    return text.rlike(r'[0-9.]{1000}|"[^"]{50000,}+"\s*+:') | too_deep


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object, without inspecting its fields."""
    return value.try_cast(StructType()).isNotNull()


def get_member(value: Column, key: str) -> Column:
    """Return an object's value for a key: SQL null if missing, JSON null if explicitly null."""
    return try_variant_get(value, f'$["{key}"]', "variant")


def members(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other value."""
    return value.try_cast("map<string, variant>")


def get_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object'; SQL null if missing."""
    json_types_by_prefix = expr(
        "map('VOI', 'null', 'BOO', 'boolean', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',"
        " 'STR', 'string', 'ARR', 'array', 'OBJ', 'object')"
    )
    return json_types_by_prefix[substring(schema_of_variant(value), 1, 3)]


def json_type_for(data_type: DataType) -> str:
    """Return the JSON type that represents a Spark type."""
    json_types = {StructType: "object", ArrayType: "array", StringType: "string"}
    return json_types.get(type(data_type), "number")


def matches_type(value: Column, data_type: DataType) -> Column:
    """Check whether a value matches a type without coercion. Null or missing values always do."""
    match data_type:
        case StructType():
            field_checks = (
                matches_type(get_member(value, field.name), field.dataType)
                for field in data_type
            )
            is_match = reduce(and_, field_checks, is_object(value))
        case ArrayType():
            is_match = forall(
                get_elements(value),
                lambda item: matches_type(item, data_type.elementType),
            )
        case LongType():
            is_match = schema_of_variant(value) == "BIGINT"
        case _:
            is_match = json_type(value) == json_type_for(data_type)
    return value.isNull() | is_variant_null(value) | is_match.eqNullSafe(True)


def matches_schema_fast_path(text: Column, schema: StructType) -> Column:
    """Check whether text is an object with exactly the schema's keys, in order, and valid types.

    Nearly all feed messages have this form, and a single regex match is many times cheaper than
    ``matches_type``. Text that fails this check may still conform to the schema.
    """
    return text.rlike(rf"\A{_build_plain_pattern(schema)}\z")


def normalize_json_shape(text: Column, schema: StructType) -> Column:
    """Normalize JSON values, preserving keys and types, so that many inputs share one shape.

    In text that matches the fast path, strings are emptied and numbers are set to 0. Any other
    text is returned unchanged.
    """
    key_pattern = f"({_PLAIN_STRING}:)"
    blanked = regexp_replace(text, rf'{key_pattern}|(")[^"]*+(")', "$1$2$3")
    normalized = regexp_replace(blanked, rf"(?<=[:,\[ ]){_PLAIN_NUMBER}", "0")
    return when(matches_schema_fast_path(text, schema), normalized).otherwise(text)


def _build_plain_pattern(data_type: DataType) -> str:
    def build_nullable_pattern(inner_type: DataType) -> str:
        return f"(?>null|{_build_plain_pattern(inner_type)})"

    match data_type:
        case StructType():
            field_patterns = (
                f'"{re.escape(f.name)}": ?{build_nullable_pattern(f.dataType)}'
                for f in data_type
            )
            return rf"\{{{', ?'.join(field_patterns)}\}}"
        case ArrayType():
            item_pattern = build_nullable_pattern(data_type.elementType)
            return rf"\[(?:{item_pattern}(?:, ?{item_pattern})*+)?+\]"
        case LongType():
            return _PLAIN_INTEGER
        case DoubleType():
            return _PLAIN_NUMBER
    return _PLAIN_STRING

"""CSV trade archives of another source: ``time,ticker,size,price,flags``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substr,
    trim,
    unix_millis,
    upper,
    when,
)

from tickwright.functions.clock import from_epoch_millis
from tickwright.functions.evaluation import pushdown_barrier
from tickwright.schemas import (
    LONG,
    STRING,
    TRADE_SCHEMA,
    conform_to_schema,
    build_schema,
)
from tickwright.storage.batch_table import write_with_quarantine
from tickwright.storage.location import Location

FIELDS = ("time", "ticker", "size", "price", "flags")
HEADER = ",".join(FIELDS)
ARCHIVE_LINE_SCHEMA = build_schema(line_id=LONG, file_name=STRING, line_text=STRING)

# Spark's CSV reader repairs stray quotes and missing fields instead of reporting them, so records
# are parsed with regular expressions.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(?:Z|[+-]\d\d:\d\d)\z"
_NUMBER_PATTERN = r"\A\d++(?:\.\d++)?\z"


def write_lines(lines: DataFrame, location: Location) -> None:
    """Append numbered lines to ``location`` as JSON Lines, which preserves any text exactly."""
    conform_to_schema(lines, ARCHIVE_LINE_SCHEMA).write.mode("append").json(
        location.path
    )


def read_lines(location: Location) -> DataFrame:
    """Read the raw archive lines from the landing directory."""
    return location.spark.read.schema(ARCHIVE_LINE_SCHEMA).json(
        location.path, mode="FAILFAST"
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_if_matches(name: str, pattern: str, data_type: str) -> Column:
    return when(col(name).rlike(pattern), col(name).try_cast(data_type))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed trade columns and a ``rejection`` reason, which is null for valid lines.

    Null, empty and header lines are filtered out.
    """
    text = col("line_text")
    fields = regexp_extract_all(concat(lit(","), text), lit(f",({_FIELD_PATTERN})"))
    tokenized = (
        lines.filter(~text.isin("", HEADER))
        .withColumn(
            "fields", pushdown_barrier(when(text.rlike(_RECORD_PATTERN), fields))
        )
        .withColumns(
            {name: _unquote(get("fields", index)) for index, name in enumerate(FIELDS)}
        )
    )
    parsed = tokenized.withColumns(
        {
            "trade_conditions": split(nullif("flags", lit("")), ","),
            "price": _cast_if_matches("price", _NUMBER_PATTERN, "double"),
            "symbol": upper(trim("ticker")),
            "trade_timestamp": from_epoch_millis(
                unix_millis(_cast_if_matches("time", _TIMESTAMP_PATTERN, "timestamp"))
            ),
            "volume": _cast_if_matches("size", _NUMBER_PATTERN, "double"),
        }
    )
    rejection_reason = (
        when(isnull("fields"), "bad_quoting")
        .when(array_size("fields") != len(FIELDS), "wrong_field_count")
        .when(isnull("trade_timestamp"), "bad_time")
        .when(col("symbol") == "", "no_ticker")
        .when(isnull("volume"), "bad_size")
        .when(isnull("price") | (col("price") <= 0), "bad_price")
    )
    return parsed.select(
        *ARCHIVE_LINE_SCHEMA.names,
        *TRADE_SCHEMA.names,
        rejection_reason.alias("rejection"),
    )


def load_lines(lines: DataFrame, location: Location) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as trades, quarantine the invalid ones, and return both tables."""
    trades, quarantine = write_with_quarantine(
        parse_lines(lines), isnull("rejection"), location
    )
    return (
        trades.select("line_id", *TRADE_SCHEMA.names),
        quarantine.select(*ARCHIVE_LINE_SCHEMA.names, "rejection"),
    )

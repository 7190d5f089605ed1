"""Feed frames landed as JSON Lines files, one frame per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    from_json,
    lit,
    substr,
    to_json,
    when,
)

from tickwright.sources.tables import get_batch_options
from tickwright.storage.location import Location

# Marks a line whose frame is encoded as a string in a JSON array. Valid JSON never starts with it.
ESCAPE_PREFIX = "\x1e"


def write_frames(frames: DataFrame, location: Location) -> None:
    """Append each frame's ``payload`` to ``location`` as one line of text that round-trips exactly.

    A payload that is null, contains a line break, or starts with a byte order mark or the escape
    prefix is JSON-encoded and marked with ``ESCAPE_PREFIX``.
    """
    escaped = concat(lit(ESCAPE_PREFIX), to_json(array("payload")))
    is_line_safe = ~col("payload").rlike(f"[\\r\\n]|^[{ESCAPE_PREFIX}\\ufeff]")
    lines = frames.select(when(is_line_safe, col("payload")).otherwise(escaped))
    lines.write.mode("append").text(location.path)


def read_frames(location: Location, streaming: bool = False) -> DataFrame:
    """Read each landed frame as a ``payload`` with its source ``file_name``."""
    spark, line = location.spark, col("value")
    reader = (
        spark.readStream.options(**get_batch_options(spark))
        if streaming
        else spark.read
    )
    decoded = from_json(substr(line, lit(2)), "array<string>")
    payload = when(
        line.startswith(ESCAPE_PREFIX) & (array_size(decoded) == 1), decoded[0]
    ).otherwise(line)
    return reader.text(location.path).select(
        col("_metadata.file_name"), payload.alias("payload")
    )

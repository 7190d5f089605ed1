"""Order-insensitive row comparisons, with timestamps as epoch microseconds."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

MILLISECOND = 1000
SECOND = 1000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_rows(result):
    """Convert a DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    if isinstance(result, list):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist()


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in values
    ]


def close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(to_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        matches = row.keys() == expected_row.keys() and all(
            close(row[k], expected_row[k]) for k in row
        )
        assert (
            matches
        ), f"got {row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"

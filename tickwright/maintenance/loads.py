"""Splits historical data into daily loads by arrival time."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickwright.functions.clock import utc_date


def split_into_daily_loads(df: DataFrame, arrival_col: str) -> dict[date, DataFrame]:
    """Return one DataFrame per UTC date of ``arrival_col``, oldest first.

    Each load is a range filter on that column, so the scan skips files from other days.
    """
    days = sorted(
        row[0] for row in df.select(utc_date(arrival_col)).distinct().collect()
    )
    return {day: df.filter(col(arrival_col).between(*day_bounds(day))) for day in days}


def day_bounds(day: date) -> tuple[datetime, datetime]:
    """Return the first and last microsecond of a UTC day."""
    return datetime.combine(day, time.min, UTC), datetime.combine(day, time.max, UTC)

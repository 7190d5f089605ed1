"""As-of joins: look up the value in effect at a given time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickwright.operators.ordered import SlicedSeries, running_last


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
    value: str,
) -> DataFrame:
    """Add to each distinct left row its key's latest right ``value`` at or before its time, or null.

    Among right rows with the same time, the one with the highest ``tiebreaker`` is used. Both sides
    are unioned into one timeline and the value is forward-filled, which avoids a range join however
    old the latest match is.
    """
    timeline = right.withColumn("is_probe", lit(False)).unionByName(
        left.withColumn("is_probe", lit(True)), allowMissingColumns=True
    )
    series = SlicedSeries.by_size(
        timeline, join_keys, [time_column, "is_probe", tiebreaker]
    ).distinct()
    forward_filled = series.preceding(**{value: running_last(col(value))})
    return forward_filled.rows.filter("is_probe").select(*left.columns, value)

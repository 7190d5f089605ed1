"""Exact percentiles of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import SlicedSeries, running_sum
from tickwright.storage.location import materialize


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str, **measures: Column
) -> DataFrame:
    """Compute the cumulative frequency distribution of ``value_col`` for each key.

    Each distinct value gets its count (``occurrences``), cumulative count (``at_or_below``) and
    the key's row count (``total``). ``measures`` are extra aggregates over rows with that value.
    """
    aggregates = (
        expr.alias(name)
        for name, expr in dict(measures, occurrences=count("*")).items()
    )
    counts = materialize(df.groupBy(*keys, value_col).agg(*aggregates))
    totals = counts.groupBy(*keys).agg(F.sum("occurrences").alias("total"))
    series = SlicedSeries.by_size(counts, keys, [value_col])
    return lookup_join(
        series.running(at_or_below=running_sum(col("occurrences"))).rows, totals, keys
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a distribution to its nearest-rank percentile, at ceil(total * percent / 100)."""
    return F.min(
        when(col("at_or_below") * 100 >= col("total") * percent, col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate a distribution to its median, averaging the two middle values for even counts."""
    upper_median = F.min(when(col("at_or_below") * 2 > col("total"), col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2

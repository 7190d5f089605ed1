"""Helpers that prevent repeated evaluation of an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator expression to block predicate pushdown.

    Otherwise, each filter on a computed column inlines its own copy of the column's expression.
    """
    return explode(array(value))

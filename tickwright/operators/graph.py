"""Connected components using DataFrame joins.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in few iterations even on long chains,
and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    stack,
    when,
)

from tickwright.operators.joins import lookup_join
from tickwright.storage.location import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` with the minimum node in its ``component``, ignoring self-loops."""
    edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    components = _symmetrize_edges(edges).select(
        "node", least("node", "neighbour").alias("component")
    )
    return components.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = map(col, ("high", "low", "low", "high"))
    return edges.select(stack(lit(2), *endpoints).alias("node", "neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"])
    return joined.select(leaf.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return nodes.filter((col("degree") > 1) & (col("lowest") < col("node"))).isEmpty()

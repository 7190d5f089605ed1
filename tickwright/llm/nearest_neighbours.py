"""Approximate nearest neighbours by NN-descent and greedy graph search.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011). Links are initialized randomly. Each pass joins every node with its neighbours'
neighbours and keeps the nearest, until few links change.

Distinct vectors are hashed into shards of bounded size, each with its own graph. All joins in a
pass are then co-partitioned, a search holds one shard in memory, and recall does not degrade as
the data grows. The trade-off is that every query fans out to every shard.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    size,
    sort_array,
    stack,
    struct,
    xxhash64,
)

from tickwright.llm.arrays import Batches, lengths_to_offsets, flatten_lists
from tickwright.llm.tables import deduplicate_by_id, scratch, stored
from tickwright.operators.joins import lookup_join
from tickwright.operators.scan import scan_groups
from tickwright.session import settings, get_shuffle_partitions

# Lets a join on shard and node reuse the existing partitioning by shard.
SHARD_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
# Wide enough for the worst case: a full shard of uniformly distributed vectors.
BEAM_WIDTH = 256


@dataclass(frozen=True)
class Shard:
    """The in-memory graph of one shard. Nodes are numbered in id order."""

    ids: np.ndarray
    vectors: np.ndarray
    links: list[np.ndarray]

    def walk(self, query: np.ndarray, beam: int) -> np.ndarray:
        """Run beam search until no link leads to a closer node; return the best ``beam`` nodes."""
        visited, expanded = np.zeros((2, len(self.ids)), bool)
        frontier = np.arange(0, len(self.ids), max(len(self.ids) // beam, 1))
        best, distances = frontier[:0], np.empty(0)
        while True:
            visited[frontier] = True
            best = np.concatenate([best, frontier])
            distances = np.concatenate(
                [distances, _squared_distances(self.vectors[frontier], query)]
            )
            nearest = np.argsort(distances, kind="stable")[:beam]
            best = best[nearest]
            distances = distances[nearest]
            # Expand several nodes per step, for fewer and larger array operations.
            if not len(to_expand := best[~expanded[best]][: beam // 16 + 1]):
                return best
            expanded[to_expand] = True
            neighbours = np.concatenate([self.links[node] for node in to_expand])
            frontier = np.unique(neighbours[~visited[neighbours]])


@dataclass(frozen=True)
class NeighbourIndex:
    """``nodes`` holds the distinct vectors and their links; ``members`` maps each row to a node."""

    nodes: DataFrame
    members: DataFrame

    def search(
        self, queries: DataFrame, k: int = 10, beam: int = BEAM_WIDTH
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries have ``vec_id`` and ``embedding`` and are filtered as in ``build_index``. The score
        is the exact Euclidean distance in double precision, and ties go to the lower id. Rows with
        the query's own id, or with a vector of a different dimension, are excluded. A wider
        ``beam`` improves recall but takes longer.
        """
        return self._nearest(
            queries, k, lambda shard, query: shard.walk(query, max(beam, k + 1))
        )

    def scan(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Like ``search``, but exact: every query is compared with every vector."""
        return self._nearest(queries, k, lambda shard, _: np.arange(len(shard.ids)))

    def recall(self, queries: DataFrame, k: int = 10, beam: int = BEAM_WIDTH) -> float:
        """Return the fraction of true nearest neighbours ``search`` finds; 1 if there are none."""
        found = self.search(queries, k, beam).select(
            "query_id", "vec_id", lit(1).alias("found")
        )
        compared = self.scan(queries, k).join(found, ["query_id", "vec_id"], "left")
        hits, total = compared.select(count("found"), count("*")).first()
        return hits / total if total else 1.0

    def _nearest(
        self,
        queries: DataFrame,
        k: int,
        get_candidates: Callable[[Shard, np.ndarray], np.ndarray],
    ) -> DataFrame:
        def search_shard(batches: Batches) -> Batches:
            shard, query_batches = _load_shard(batches)
            for batch in query_batches:
                results = []
                for query in _to_matrix(pa.chunked_array([batch["embedding"]])):
                    nodes = np.sort(get_candidates(shard, query))
                    scores = np.sqrt(
                        _squared_distances(shard.vectors[nodes].astype(float), query)
                    )
                    best = np.argsort(scores, kind="stable")[: k + 1]
                    results.append((shard.ids[nodes[best]], scores[best]))
                query_ids = np.repeat(
                    batch["vec_id"].to_numpy(), [len(ids) for ids, _ in results]
                )
                columns = [query_ids, *map(np.concatenate, zip(*results))]
                yield pa.record_batch(columns, ["query_id", "node_id", "score"])

        length = size("embedding").alias("length")
        shards = self.nodes.groupBy(length)
        shards = shards.agg(F.min("shard").alias("low"), F.max("shard").alias("high"))
        shard_queries = lookup_join(
            filter_valid_vectors(queries).select("*", length), shards, ["length"]
        )
        shard = explode(sequence("low", "high")).alias("shard")
        shard_queries = shard_queries.select("vec_id", "embedding", shard)
        # A shard's nodes sort before its queries, so the graph loads first and queries can stream.
        rows = self.nodes.unionByName(shard_queries, allowMissingColumns=True)
        rows = rows.withColumn("is_query", col("node").isNull())
        schema = "query_id long, node_id long, score double"
        hits = scan_groups(rows, ["shard"], ["is_query", "node"], search_shard, schema)

        nodes = _top_n_per_key(hits, k + 1, "query_id", "score", "node_id").drop("rank")
        members = _top_n_per_key(self.members, k + 1, "node_id", "vec_id").drop("rank")
        candidates = lookup_join(nodes, members, ["node_id"]).filter(
            col("vec_id") != col("query_id")
        )
        nearest = _top_n_per_key(candidates, k, "query_id", "score", "vec_id")
        return nearest.select("query_id", "rank", "vec_id", "score")


def build_index(
    vectors: DataFrame,
    degree: int = 16,
    shard_rows: int = 16_384,
    max_passes: int = 8,
    tolerance: float = 0.1,
) -> NeighbourIndex:
    """Index the ``embedding`` of every ``vec_id`` and store the index in the shared folder.

    Each node links to its ``degree`` nearest neighbours, plus up to as many reverse links.
    Iteration stops once a pass changes less than the fraction ``tolerance`` of all links. Identical
    vectors are deduplicated into one node. See ``filter_valid_vectors`` for which rows are indexed.
    """
    spark = vectors.sparkSession
    vectors = filter_valid_vectors(vectors)
    with scratch(spark, "descent") as materialize, settings(spark, SHARD_JOIN_CONF):
        distinct = materialize(
            vectors.groupBy("embedding").agg(F.min("vec_id").alias("node_id"))
        )
        graph = nodes = materialize(_init_random_graph(distinct, degree, shard_rows))
        for iteration in range(max_passes):
            graph = materialize(
                _nn_descent_step(
                    nodes, _add_reverse_links(graph, degree, iteration), degree
                )
            )
            if (graph.select(avg("changed")).first()[0] or 0) < tolerance * degree:
                break
        links = _add_reverse_links(graph, degree, max_passes)
        indexed = _repartition_by_shard(nodes.drop("links")).join(
            links, ["shard", "node"]
        )
        members = lookup_join(vectors, distinct, ["embedding"]).drop("embedding")
        return NeighbourIndex(
            stored(indexed, "graph"), stored(members, "graph-members")
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping null, empty, zero and non-finite vectors.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    is_float32 = dict(vectors.select("embedding").dtypes)["embedding"] == "array<float>"
    embedding = (
        col("embedding") if is_float32 else col("embedding").cast("array<double>")
    )
    deduplicated = deduplicate_by_id(
        vectors.select(col("vec_id").cast("long"), embedding), "vec_id"
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    return deduplicated.filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )


def _repartition_by_shard(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df.sparkSession), "shard")


def _top_n_per_key(df: DataFrame, n: int, key: str, *order_by: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _init_random_graph(vectors: DataFrame, degree: int, shard_rows: int) -> DataFrame:
    """Assign each distinct vector a shard, a node number within that shard and random links.

    Vectors of the same dimension get consecutive shard ids.
    """
    with_length = vectors.withColumn("length", size("embedding").cast("long"))
    counts = with_length.groupBy("length").agg(
        ceil(count("*") / shard_rows).alias("shards")
    )
    shard = shiftleft("length", 32) + pmod(xxhash64("node_id"), "shards")
    sharded = _repartition_by_shard(
        lookup_join(with_length, counts, ["length"]).withColumn("shard", shard)
    )
    shard_window = Window.partitionBy("shard")
    numbered = sharded.withColumns(
        {
            "node": row_number().over(shard_window.orderBy("node_id")) - 1,
            "size": count("*").over(shard_window),
        }
    )
    random_links = (
        pmod(xxhash64("node_id", lit(seed)), "size") for seed in range(degree)
    )
    links = array(*random_links).cast("array<int>").alias("links")
    return numbered.select(
        "shard", "node", col("node_id").alias("vec_id"), "embedding", links
    )


def _add_reverse_links(graph: DataFrame, degree: int, seed: int) -> DataFrame:
    """Extend each node's ``links`` with a random sample of the nodes that link to it."""
    edges = _repartition_by_shard(graph).select(
        "shard", "node", explode("links").alias("other")
    )
    sort_key = pmod(xxhash64("node", "other", lit(seed)), lit(1 << 30)).cast("int")
    edge_columns = (
        col("node"),
        lit(-1),
        col("other"),
        col("other"),
        sort_key,
        col("node"),
    )
    bidirectional = edges.select(
        "shard", stack(lit(2), *edge_columns).alias("node", "lot", "other")
    )
    links = array_distinct(sort_array(collect_list(struct("lot", "other")))["other"])
    return bidirectional.groupBy("shard", "node").agg(
        F.slice(links, 1, 2 * degree).alias("links")
    )


def _nn_descent_step(nodes: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """Run one pass: link each node to its nearest nodes within two hops and count the new links."""
    first_hop = graph.select(
        "shard", "node", posexplode("links").alias("step", "neighbour")
    )
    second_hop = graph.select("shard", col("node").alias("neighbour"), "links")
    paths = first_hop.join(second_hop.hint("shuffle_hash"), ["shard", "neighbour"])

    def select_nearest(paths: pa.Table, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node")
        paths = paths.sort_by([("node", "ascending"), ("step", "ascending")])
        vectors = _to_matrix(nodes["embedding"])
        neighbours = paths["neighbour"].to_numpy()
        two_hop, lengths = flatten_lists(paths["links"])
        row_offsets = np.searchsorted(
            paths["node"].to_numpy(), np.arange(len(nodes) + 1)
        )
        link_offsets = lengths_to_offsets(lengths)[row_offsets]
        links = []
        changed = []
        for node, vector in enumerate(vectors):
            one_hop = neighbours[row_offsets[node] : row_offsets[node + 1]]
            is_candidate = np.zeros(len(vectors), bool)
            is_candidate[one_hop] = is_candidate[
                two_hop[link_offsets[node] : link_offsets[node + 1]]
            ] = True
            is_candidate[node] = False
            # The next node is always a candidate, so every node gets at least one link.
            is_candidate[(node + 1) % len(vectors)] = True
            candidates = np.flatnonzero(is_candidate).astype(np.int32)
            distances = _squared_distances(vectors.take(candidates, axis=0), vector)
            links.append(
                candidates[
                    np.argpartition(distances, min(degree, len(candidates)) - 1)[
                        :degree
                    ]
                ]
            )
            changed.append(
                len(set(links[-1].tolist()).difference(one_hop[:degree].tolist()))
            )
        keys = {name: nodes[name] for name in ("shard", "node")}
        return pa.table(keys | {"links": links, "changed": changed})

    # toDF assigns new attribute ids, so the columns are distinct from the cogroup's other side.
    columns = "shard", "node", "embedding"
    embeddings = _repartition_by_shard(nodes.select(*columns)).toDF(*columns)
    shards = paths.groupBy("shard").cogroup(embeddings.groupBy("shard"))
    return shards.applyInArrow(
        select_nearest, "shard long, node int, links array<int>, changed long"
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(vectors)[0].reshape(len(vectors), -1)


def _squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        diffs = vectors - point
        return np.einsum("ij,ij->i", diffs, diffs)


def _load_shard(batches: Batches) -> tuple[Shard, Batches]:
    """Load the graph from a shard's leading rows and return it with the remaining query batches."""
    node_batches, query_batches = [], []
    for batch in batches:
        node_batches.append(batch[: (node_count := batch["is_query"].false_count)])
        if node_count < len(batch):
            query_batches = [batch[node_count:]]
            break
    nodes = pa.Table.from_batches(node_batches)
    links, lengths = flatten_lists(nodes["links"])
    links = np.split(links, lengths_to_offsets(lengths)[1:-1])
    shard = Shard(nodes["vec_id"].to_numpy(), _to_matrix(nodes["embedding"]), links)
    return shard, chain(query_batches, batches)

import math

import numpy as np

from tests.llm import corpus
from tests.support.compare import assert_same_rows
from tickwright.llm import jobs
from tickwright.llm.nearest_neighbours import build_index

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    neighbours = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = {
            key: v
            for key, v in vectors.items()
            if key != query_id and len(v) == len(query)
        }
        ranked = sorted(
            (math.dist(query, vector), key) for key, vector in candidates.items()
        )
        for rank, (score, key) in enumerate(ranked[:k], 1):
            neighbours.append(
                {"query_id": query_id, "rank": rank, "vec_id": key, "score": score}
            )
    return neighbours


def recall(actual, expected):
    actual, expected = (
        {(row["query_id"], row["vec_id"]) for row in rows}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_search_handles_invalid_vectors_duplicates_and_ties(spark, as_if_large):
    valid = {vec_id: [1.0, 1.0] for vec_id in range(40)}
    valid |= {50: [1.0, 2.0], 51: [2.0, 1.0], 52: [0.0, -1.0], 53: [2.0**120, 1.0]}
    valid |= {60: [1.0, 2.0, 3.0], 61: [3.0, 2.0, 1.0], 70: [5.0]}
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [-math.inf, 1.0]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 100),
        (None, [1.0, 1.0]),
        (50, valid[50]),
    ]
    vectors = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA)
    )
    index = build_index(vectors)
    assert_same_rows(index.search(vectors), brute_force_knn(valid, valid))
    assert (
        index.members.count() == len(valid) and index.search(vectors.limit(0)).isEmpty()
    )
    assert build_index(vectors.limit(0)).search(vectors).isEmpty()


def test_nn_descent_improves_recall(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(4500, 16))
    points[::3] = points[0] + rng.normal(scale=0.01, size=(1500, 16))
    rows = dict(enumerate(points.astype(np.float32).tolist()))
    vectors = spark.createDataFrame(rows.items(), VECTORS_SCHEMA)
    queries = vectors.filter("vec_id % 50 = 0")
    expected = brute_force_knn(rows, range(0, 4500, 50))

    index = build_index(vectors, degree=10, shard_rows=2000)
    assert_same_rows(index.scan(queries), expected)
    measured_recall = recall(index.search(queries, beam=32).collect(), expected)
    assert measured_recall >= 0.95 and measured_recall == index.recall(queries, beam=32)
    unrefined_index = build_index(vectors, degree=10, shard_rows=2000, max_passes=0)
    assert recall(unrefined_index.search(queries, beam=32).collect(), expected) < 0.7


def test_recall_and_distances_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in corpus.read_rows(data_dir, "embeddings")
    }
    expected = brute_force_knn(vectors, [key for key in vectors if key % 100 == 0])
    actual = jobs.embedding_neighbours(spark, data_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
    assert all(
        math.isclose(r.score, math.dist(vectors[r.query_id], vectors[r.vec_id]))
        for r in actual
    )

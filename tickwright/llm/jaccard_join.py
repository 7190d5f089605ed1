"""Exact Jaccard similarity join on word shingles, with PartEnum candidate generation.

1. Documents with identical shingle sets are deduplicated, keeping the lowest id.
2. Shared signatures assign documents to candidate buckets, keyed by ``meeting`` (see ``partenum``).
3. The sets in a bucket are compared in tiles of bounded size, so candidate pairs are never
   materialized. When only connected components are needed, the members of a large bucket are first
   matched against one pivot document (``centre``), and only the unmatched ones (``loose``) are
   compared with all other members.

Shingles are compared by 64-bit hash. Each step recomputes them, which is cheaper than storing or
shuffling the sets of the many documents that have no near-duplicate.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickwright.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    split_batches,
)
from tickwright.llm.partenum import SIGNATURE_DTYPE, PartEnum
from tickwright.llm.repeats import (
    PACKED_SCHEMA,
    bin_count,
    pack,
    find_duplicate_records,
)
from tickwright.llm.tables import (
    Materializer,
    select_document_texts,
    filter_by_id,
    deduplicate_by_id,
    scratch,
    stored,
)
from tickwright.llm.words import compute_shingle_sets
from tickwright.operators.graph import connected_components
from tickwright.operators.joins import lookup_join

LINKS_SCHEMA = "meeting long, doc_id long, other_id long, similarity double"
SLICE_BYTES = 256 << 10
# Target number of shingles per block of a bucket, and the overhead added for each document.
BLOCK_SHINGLES, DOCUMENT_OVERHEAD = 200_000, 200
# The pivot pass over a large bucket replicates only the pivot's set, so its blocks can be smaller.
SMALL_MEETING, CENTRE_SPLIT = 128, 16


def near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id``, the lowest connected id, for each ``doc_id``.

    Each document is represented by its distinct shingles of ``width`` words; a shorter text is a
    single shingle. Two documents are linked if their intersection is at least ``percent`` percent
    of their union. Null or blank text has an empty set and matches nothing. Rows with a null id
    are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    with scratch(docs.sparkSession, "jaccard") as materialize:
        tables = _JoinTables(
            select_document_texts(docs),
            width,
            PartEnum(percent),
            block_shingles,
            materialize,
        )
        components = connected_components(tables.spanning_links(), "doc_id", "other_id")
        components = components.withColumnRenamed("node", "original")
        joined = lookup_join(tables.copies, components, ["original"], "left")
        component_id = coalesce("component", "original").alias("component_id")
        return stored(joined.select("doc_id", "n_shingles", component_id), "components")


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and a mapping from documents to canonical ids.

    Pairs have ``doc_id``, a lower ``other_id`` and their ``similarity``. The mapping has each
    ``doc_id`` with ``n_shingles`` and ``original``, the lowest id with the same set. Input is
    handled as in ``near_duplicate_components``.
    """
    with scratch(docs.sparkSession, "jaccard") as materialize:
        tables = _JoinTables(
            select_document_texts(docs),
            width,
            PartEnum(percent),
            block_shingles,
            materialize,
        )
        return stored(tables.all_links(), "links"), stored(tables.copies, "copies")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each component, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id")
    components = near_duplicate_components(docs, width, percent)
    return filter_by_id(docs, components.filter("doc_id != component_id"), keep=False)


class _JoinTables:
    """Materialized intermediate tables for one similarity join.

    ``copies`` maps documents to canonical ids, ``guests`` lists the members of each candidate
    bucket, and ``sets`` holds their shingle sets.
    """

    def __init__(
        self,
        texts: DataFrame,
        width: int,
        scheme: PartEnum,
        block: int,
        materialize: Materializer,
    ):
        self._percent = scheme.percent
        self._block = block
        self._store = materialize
        self.copies = materialize(
            _assign_canonical_ids(materialize(_compute_set_digests(texts, width)))
        )
        signatures = materialize(
            _find_shared_signatures(texts, self.copies, width, scheme)
        )
        members = materialize(scheme.meetings(signatures))
        shared_buckets = members.groupBy("meeting").count().filter(col("count") > 1)
        weight = (col("n_shingles") + DOCUMENT_OVERHEAD).alias("weight")
        weights = self.copies.select("doc_id", weight)
        self.guests = materialize(
            lookup_join(members, shared_buckets, ["meeting"], "semi").join(
                weights, "doc_id"
            )
        )
        self.sets = materialize(
            _build_shingle_sets(filter_by_id(texts, self.guests, keep=True), width)
        )

    def all_links(self) -> DataFrame:
        tiles = self._pair_blocks(self.guests.withColumn("loose", lit(True)))
        return self._compare(tiles, spanning=False).drop("meeting").distinct()

    def spanning_links(self) -> DataFrame:
        """Return id pairs with the same connected components as the full set of links."""
        pivot_score = struct(col("n_signatures") / col("weight"), "doc_id")
        n_blocks = self._blocks(col("weight"))
        is_large = (n_blocks > 1) | (count("*") > SMALL_MEETING)
        bucket_plans = self.guests.groupBy("meeting").agg(
            when(is_large, n_blocks * CENTRE_SPLIT).otherwise(n_blocks).alias("blocks"),
            max_by("doc_id", pivot_score).alias("centre"),
        )
        members = lookup_join(self.guests, bucket_plans, ["meeting"])
        is_pivot = col("doc_id") == col("centre")
        block_ids = when(is_pivot, _index_sequence("blocks")).otherwise(
            array(_hash_bucket("blocks"))
        )
        tile = explode(block_ids).alias("tile")
        tiles = members.select("meeting", "doc_id", tile, is_pivot.alias("leads"))
        initial_links = self._store(self._compare(tiles, spanning=True))

        large_buckets = members.filter(col("blocks") > 1).join(
            initial_links, ["meeting", "doc_id"], "left"
        )
        is_unmatched = ~is_pivot & ~col("other_id").eqNullSafe(col("centre"))
        large_buckets = self._store(
            large_buckets.select(
                "meeting", "doc_id", "weight", is_unmatched.alias("loose")
            )
        )
        links = initial_links.union(
            self._compare(self._pair_blocks(large_buckets), spanning=True)
        )
        return self._store(links.select("doc_id", "other_id").distinct())

    def _blocks(self, weight: Column) -> Column:
        n_blocks = ceil(coalesce(F.sum(weight), lit(0)) / self._block)
        return least(n_blocks, count(weight))

    def _pair_blocks(self, members: DataFrame) -> DataFrame:
        """Build a tile for each pair of blocks in a bucket where either has unmatched members."""
        is_unmatched = col("loose")
        weight = col("weight")
        bucket_plans = members.groupBy("meeting").agg(
            self._blocks(when(is_unmatched, weight)).alias("loose_blocks"),
            self._blocks(when(~is_unmatched, weight)).alias("tied_blocks"),
        )
        members = lookup_join(
            members, bucket_plans.filter(col("loose_blocks") > 0), ["meeting"]
        )
        members = members.withColumn("blocks", col("loose_blocks") + col("tied_blocks"))
        matched_block = col("loose_blocks") + _hash_bucket("tied_blocks")
        own_block = when(is_unmatched, _hash_bucket("loose_blocks")).otherwise(
            matched_block
        )
        other_blocks = when(is_unmatched, _index_sequence("blocks")).otherwise(
            _index_sequence("loose_blocks")
        )
        paired = members.withColumn("own", own_block).withColumn(
            "other", explode(other_blocks)
        )
        tile = least("own", "other") * col("blocks") + greatest("own", "other")
        return paired.select(
            "meeting", "doc_id", tile.alias("tile"), lit(False).alias("leads")
        )

    def _compare(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        percent = self._percent

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("leads", "descending"), ("doc_id", "ascending")])
            data, offsets = flatten_bytes(tile["shingles"].combine_chunks())
            matches = list(
                find_tile_links(
                    data.view("<u8"), np.diff(offsets) // 8, percent, spanning
                )
            )
            doc_indices, other_indices, similarity = np.concatenate(
                [np.empty((3, 0)), *matches], axis=1
            )
            links = tile.select(["meeting", "doc_id"]).take(doc_indices.astype(int))
            links = links.append_column(
                "other_id", tile["doc_id"].take(other_indices.astype(int))
            )
            return links.append_column("similarity", pa.array(similarity))

        grouped = lookup_join(tiles, self.sets, ["doc_id"]).groupBy("meeting", "tile")
        return grouped.applyInArrow(compare_tile, LINKS_SCHEMA)


def find_tile_links(
    elements: np.ndarray, sizes: np.ndarray, percent: int, spanning: bool
) -> Iterator[np.ndarray]:
    """Yield links among concatenated sets as three rows: set index, lower set index, similarity.

    With ``spanning``, a visited set is removed from the candidates. It is reported once, paired
    with the first set of its component, with the similarity of the link that reached it.
    """
    codes = pa.array(elements).dictionary_encode().indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    code_mask = np.bincount(codes) > 1
    is_candidate = (
        100 * np.add.reduceat(code_mask[codes], offsets[:-1]) >= percent * sizes
    )
    pending = np.flatnonzero(is_candidate)
    pending_codes = codes[np.repeat(is_candidate, sizes)]
    code_mask[:] = False
    stack: list[int] = []
    while len(pending):
        if not stack:
            root = pending[0]
            stack = [root]
            pending = pending[1:]
            pending_codes = pending_codes[sizes[root] :]
        current_codes = codes[offsets[current := stack.pop()] : offsets[current + 1]]
        code_mask[current_codes] = True
        intersection = np.add.reduceat(
            code_mask[pending_codes], lengths_to_offsets(sizes[pending])[:-1]
        )
        code_mask[current_codes] = False
        union = len(current_codes) + sizes[pending] - intersection
        if (is_match := 100 * intersection >= percent * union).any():
            yield np.stack(
                [
                    pending[is_match],
                    np.full(is_match.sum(), root),
                    (intersection / union)[is_match],
                ]
            )
            if spanning:
                stack += pending[is_match].tolist()
                pending, pending_codes = (
                    pending[~is_match],
                    pending_codes[np.repeat(~is_match, sizes[pending])],
                )


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("doc_id"), count_col)


def _shingle_batches(
    batches: Batches, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in split_batches(batches, SLICE_BYTES):
        yield batch["doc_id"].to_numpy(), *compute_shingle_sets(batch["text"], width)


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def build_sets(batches: Batches) -> Batches:
        for ids, shingles, sizes in _shingle_batches(batches, width):
            packed = to_binary_array(
                shingles.astype("<u8").view(np.uint8), 8 * lengths_to_offsets(sizes)
            )
            yield pa.record_batch({"doc_id": ids, "shingles": packed})

    return texts.mapInArrow(build_sets, "doc_id long, shingles binary")


def _compute_set_digests(texts: DataFrame, width: int) -> DataFrame:
    def compute_digests(batches: Batches) -> Batches:
        for ids, shingles, sizes in _shingle_batches(batches, width):
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(lengths_to_offsets(sizes))
            ]
            yield pa.record_batch(
                {"doc_id": ids, "n_shingles": sizes, "digest": digests}
            )

    return texts.mapInArrow(
        compute_digests, "doc_id long, n_shingles long, digest binary"
    )


def _assign_canonical_ids(digests: DataFrame) -> DataFrame:
    by_digest = digests.filter(col("n_shingles") > 0).groupBy("digest")
    duplicates = by_digest.agg(
        when(count("*") > 1, F.min("doc_id")).alias("original")
    ).dropna()
    canonical_id = coalesce("original", "doc_id").alias("original")
    return lookup_join(digests, duplicates, ["digest"], "left").select(
        "doc_id", "n_shingles", canonical_id
    )


def _find_shared_signatures(
    texts: DataFrame, canonical_ids: DataFrame, width: int, scheme: PartEnum
) -> DataFrame:
    """Return the signatures shared by at least two distinct shingle sets."""
    expected_count = scheme.expected_signatures(col("n_shingles"))
    n_bins = bin_count(
        texts.sparkSession, canonical_ids.select(F.sum(expected_count)).first()[0] or 0
    )

    def compute_signatures(batches: Batches) -> Batches:
        return pack(
            (scheme.sign(*shingled) for shingled in _shingle_batches(batches, width)),
            n_bins,
        )

    canonical_docs = filter_by_id(
        texts, canonical_ids.filter("doc_id != original"), keep=False
    )
    packed = canonical_docs.sortWithinPartitions("doc_id").mapInArrow(
        compute_signatures, PACKED_SCHEMA
    )
    return find_duplicate_records(packed, SIGNATURE_DTYPE)

"""Exact substring deduplication of a corpus using a distributed suffix array.

1. Extract suffixes at anchors that identical passages must share (see ``suffix_buckets``). A suffix
   with a unique prefix cannot match anything, so it is filtered out before any text is shuffled.
2. Range-partition the remaining suffixes by prefix using sampled splitters. Suffixes equal to a
   splitter are spread over all adjacent buckets, which avoids skew even for a passage that occurs
   in a third of the corpus.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes to find duplicates.
4. A window whose suffix matches a splitter may have a duplicate across that boundary. These few
   windows are compared across buckets by their 128-bit digests.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    segment_ids,
    ranges,
    split_batches,
)
from tickwright.llm.repeats import (
    RECORDS_PER_BIN,
    PACKED_SCHEMA,
    bin_count,
    pack,
    find_duplicate_records,
)
from tickwright.llm.suffix_buckets import ANCHOR_DTYPE, Windows
from tickwright.llm.tables import (
    select_document_texts,
    filter_by_id,
    group_round_robin,
    scratch,
    stored,
)
from tickwright.session import get_shuffle_partitions

SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
SUFFIXES_SCHEMA = "range long, lane long, back long, context binary, places array<long>"
SLICE_BYTES = 2 << 20
SUFFIXES_PER_BUCKET = 20_000
# At 400 bytes per suffix, these cap the collected sample at 105 MB and the broadcast at 7 MB.
MAX_RANGES, SAMPLES_PER_RANGE = 16_384, 16
BOUNDARY_WINDOW_DTYPE = np.dtype([("key", "S16"), ("doc_id", "<i8"), ("start", "<i4")])
WINDOWS_PER_BATCH = 50_000


def deduplicate_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_suffixes: int = SUFFIXES_PER_BUCKET
) -> DataFrame:
    """Return ``n_bytes``, the removed ``spans`` and the remaining ``kept`` bytes per ``doc_id``.

    A byte of the UTF-8 text is removed if it is part of a substring of length ``min_bytes`` that
    also occurs at another position, in the same document or another. Overlapping matches count, all
    occurrences are removed, and matches never cross document boundaries. Spans are the maximal runs
    of removed bytes, as zero-based ``start`` and ``end`` offsets. ``kept`` is binary because a span
    may split a multi-byte character.

    Null text is treated as empty. Rows with a null id are dropped, rows are deduplicated by id, and
    other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_document_texts(docs)
    duplicate_spans = _find_duplicate_spans(texts, Windows(min_bytes), bucket_suffixes)
    texts_with_spans = texts.join(
        _collect_per_document(duplicate_spans, "runs"), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(
        _remove_duplicate_spans,
        f"doc_id long, n_bytes long, {SPANS_SCHEMA}, kept binary",
    )


def _find_duplicate_spans(
    texts: DataFrame, windows: Windows, bucket_suffixes: int
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of each duplicate span. Spans may overlap."""
    spark = texts.sparkSession
    with scratch(spark, "suffixes") as materialize:
        anchors = materialize(_find_matching_anchors(texts, windows))
        count = anchors.count()
        num_buckets = 2 * max(
            math.ceil(count / bucket_suffixes), get_shuffle_partitions(spark)
        )
        sampled_anchors = materialize(
            _sample_anchors(
                anchors, count, min(num_buckets, MAX_RANGES) * SAMPLES_PER_RANGE
            )
        )
        splitters = spark.sparkContext.broadcast(
            _compute_range_boundaries(texts, sampled_anchors, windows)
        )
        num_lanes = math.ceil(num_buckets / MAX_RANGES)
        suffixes = _bucket_suffixes(
            _join_anchors(texts, anchors), windows, splitters, num_lanes
        )
        bins = bin_count(spark, count * windows.reach / 8)
        bucket_results = materialize(
            _find_duplicates_in_buckets(suffixes, windows, splitters, bins)
        )

        local_spans = bucket_results.select("doc_id", "start", "end").dropna()
        boundary_spans = find_duplicate_records(
            bucket_results.drop(*local_spans.columns).dropna(), BOUNDARY_WINDOW_DTYPE
        )
        boundary_spans = boundary_spans.select(
            "doc_id", "start", col("start") + windows.length
        )
        periodic_spans = anchors.where("periodic > 0").selectExpr(
            "doc_id", "first", "first + periodic"
        )
        return stored(
            _compact_partitions(
                local_spans.union(boundary_spans).union(periodic_spans), count
            ),
            "repeated-runs",
        )


def _find_matching_anchors(texts: DataFrame, windows: Windows) -> DataFrame:
    total_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    estimated_anchors = 2 * total_bytes / (windows.reach + 1)
    bins = bin_count(texts.sparkSession, estimated_anchors)

    def extract_anchors(batches: Batches) -> Batches:
        return pack(
            (chunk for batch in batches for chunk in windows.anchors(*batch.columns)),
            bins,
        )

    packed = texts.sortWithinPartitions("doc_id").mapInArrow(
        extract_anchors, PACKED_SCHEMA
    )
    return _compact_partitions(
        find_duplicate_records(packed, ANCHOR_DTYPE), estimated_anchors
    )


def _compact_partitions(rows: DataFrame, num_anchors: float) -> DataFrame:
    """Coalesce to one partition per bin of source anchors, or one per core if that is more.

    The session's partition count is sized for texts and would write these short rows as tiny files.
    Without its native library, Hadoop spawns several processes on the executor for each local file.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(math.ceil(num_anchors / RECORDS_PER_BIN), num_cores))


def _collect_per_document(rows: DataFrame, name: str) -> DataFrame:
    """Collect rows into one list per document. The list size is bounded by the document length."""
    row_list = collect_list(struct(*rows.drop("doc_id").columns)).alias(name)
    return rows.repartition("doc_id").groupBy("doc_id").agg(row_list)


def _join_anchors(texts: DataFrame, anchors: DataFrame) -> DataFrame:
    return texts.join(
        _collect_per_document(anchors.drop("periodic"), "anchors"), "doc_id"
    )


def _iter_anchor_contexts(
    batch: pa.RecordBatch, window_length: int
) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Iterate over each anchor's document id, key, first window position, offset and context."""
    data, bounds = flatten_bytes(batch["text"])
    doc_idx = segment_ids(batch["anchors"].value_lengths().to_numpy())
    key, first_window, count, anchor_offset = (
        field.to_numpy() for field in batch["anchors"].flatten().flatten()
    )
    text = data.tobytes()
    start = bounds[doc_idx] + first_window
    contexts = (
        text[a:b]
        for a, b in zip(start.tolist(), (start + count + window_length - 1).tolist())
    )
    columns = batch["doc_id"].to_numpy()[doc_idx], key, first_window, anchor_offset
    return zip(*(column.tolist() for column in columns), contexts)


def _sample_anchors(anchors: DataFrame, count: int, size: int) -> DataFrame:
    """Sample about ``size`` anchors, half from all anchors and half from distinct prefix keys.

    This balances the ranges by both occurrence count and row count after duplicates are grouped.
    """
    (num_keys,) = anchors.select(approx_count_distinct("key")).first()

    def sample_by_hash(population_size: int, *columns: str) -> DataFrame:
        return anchors.where(
            pmod(xxhash64(*columns), lit(2 * population_size // size + 1)) == 0
        )

    return sample_by_hash(count, "doc_id", "first").union(
        sample_by_hash(num_keys, "key").dropDuplicates(["key"])
    )


def _compute_range_boundaries(
    texts: DataFrame, sampled_anchors: DataFrame, windows: Windows
) -> list[bytes]:
    """Pick evenly spaced splitters from the sorted, zero-padded suffixes of the sampled anchors."""

    def extract_suffixes(batches: Batches) -> Batches:
        for batch in batches:
            suffixes = [
                context[anchor_offset:]
                for *_, anchor_offset, context in _iter_anchor_contexts(
                    batch, windows.length
                )
            ]
            yield pa.record_batch(
                {"suffix": [suffix.ljust(windows.length, b"\0") for suffix in suffixes]}
            )

    sample = _join_anchors(
        filter_by_id(texts, sampled_anchors, keep=True), sampled_anchors
    )
    sample = sorted(
        sample.mapInArrow(extract_suffixes, "suffix binary").toArrow()[0].to_pylist()
    )
    return sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]


def _bucket_suffixes(
    texts: DataFrame, windows: Windows, splitters: Broadcast, num_lanes: int
) -> DataFrame:
    """Assign each suffix a ``range``, grouping a batch's duplicates into one row of positions.

    If the ``MAX_RANGES`` cap would make buckets too large, each range is subpartitioned into lanes
    by prefix hash. This is safe because matching suffixes always share that prefix.
    """

    def assign_buckets(batches: Batches) -> Batches:
        for batch in split_batches(batches, SLICE_BYTES):
            boundaries = splitters.value
            positions = defaultdict(list)
            for (
                doc_id,
                key,
                first_window,
                anchor_offset,
                context,
            ) in _iter_anchor_contexts(batch, windows.length):
                suffix = context[anchor_offset:].ljust(windows.length, b"\0")
                low = bisect_left(boundaries, suffix)
                high = bisect_right(boundaries, suffix)
                range_id = low + hash((doc_id, first_window)) % (high - low + 1)
                positions[range_id, key % num_lanes, anchor_offset, context] += (
                    doc_id,
                    first_window,
                )
            columns = [*map(list, zip(*positions)), list(positions.values())]
            yield pa.record_batch(columns, SUFFIXES_SCHEMA.split()[::2])

    return texts.mapInArrow(assign_buckets, SUFFIXES_SCHEMA)


def _find_duplicates_in_buckets(
    suffixes: DataFrame, windows: Windows, splitters: Broadcast, bins: int
) -> DataFrame:
    """Return two kinds of rows: duplicate spans within a bucket, and packed boundary windows."""
    schema = StructType.fromDDL(f"doc_id long, start long, end long, {PACKED_SCHEMA}")
    empty_table = to_arrow_schema(schema).empty_table()

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        contexts = bucket["context"].to_pylist()
        anchor_offsets = bucket["back"].to_numpy()
        positions, lengths = flatten_lists(bucket["places"])
        (doc_ids, first_windows), occurrence_counts = (
            positions.reshape(-1, 2).T,
            lengths // 2,
        )
        position_offsets = lengths_to_offsets(occurrence_counts)
        range_id = bucket["range"][0].as_py()
        boundaries = splitters.value[max(range_id - 1, 0) : range_id + 1]
        is_duplicate, at_boundary = windows.judge_bucket(
            contexts, anchor_offsets.tolist(), boundaries
        )
        for row in np.flatnonzero(occurrence_counts > 1):
            is_duplicate[
                row,
                windows.length
                + anchor_offsets[row]
                - len(contexts[row]) : anchor_offsets[row]
                + 1,
            ] = True

        rows, edges = np.nonzero(np.diff(is_duplicate, prepend=False, append=False))
        rows, min_distance, max_distance = rows[::2], edges[::2], edges[1::2] - 1
        run_idx = segment_ids(occurrence_counts[rows])
        position_idx = ranges(position_offsets[rows], occurrence_counts[rows])
        anchor_pos = first_windows[position_idx] + anchor_offsets[rows[run_idx]]
        last_window = anchor_pos - min_distance[run_idx]
        spans = _merge_spans(
            doc_ids[position_idx],
            anchor_pos - max_distance[run_idx],
            last_window + windows.length,
        )

        def hash_boundary_windows(flat_indices: np.ndarray) -> np.ndarray:
            rows, distance = np.divmod(flat_indices, windows.reach)
            offsets = anchor_offsets[rows] - distance
            records = np.empty(len(flat_indices), BOUNDARY_WINDOW_DTYPE)
            window_positions = zip(rows.tolist(), offsets.tolist())
            texts = (
                contexts[row][offset : offset + windows.length]
                for row, offset in window_positions
            )
            records["key"] = list(map(xxhash.xxh3_128_digest, texts))
            records["doc_id"] = doc_ids[position_offsets[rows]]
            records["start"] = first_windows[position_offsets[rows]] + offsets
            return records

        flat_indices = np.flatnonzero(at_boundary)
        chunks = map(
            hash_boundary_windows,
            np.array_split(flat_indices, len(flat_indices) // WINDOWS_PER_BATCH + 1),
        )
        tables = [
            pa.table([*spans], ["doc_id", "start", "end"]),
            *map(pa.table, pack(chunks, bins)),
        ]
        return pa.concat_tables([empty_table, *tables], promote_options="default")

    return group_round_robin(suffixes, "range", "lane").applyInArrow(
        find_duplicates, schema
    )


def _merge_spans(
    doc_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort spans and merge those that overlap or are adjacent within a document."""
    unique_ids, doc_idx = np.unique(doc_ids, return_inverse=True)
    start = np.sort(doc_idx << 32 | start)
    end = np.sort(doc_idx << 32 | end)
    is_gap = np.ones(len(start) + 1, bool)
    is_gap[1:-1] = start[1:] > end[:-1]
    start, end = start[is_gap[:-1]], end[is_gap[1:]]
    return unique_ids[start >> 32], start & 0xFFFFFFFF, end & 0xFFFFFFFF


def _remove_duplicate_spans(batches: Batches) -> Batches:
    for batch in split_batches(batches, SLICE_BYTES):
        data, bounds = flatten_bytes(batch["text"])
        row_idx = segment_ids(batch["runs"].value_lengths().fill_null(0).to_numpy())
        row_idx, start, end = _merge_spans(
            row_idx, *map(np.asarray, batch["runs"].flatten().flatten())
        )
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        spans = to_list_array(
            spans, np.searchsorted(row_idx, np.arange(len(batch) + 1))
        )

        edges = np.column_stack([start, end]).ravel() + np.repeat(bounds[row_idx], 2)
        lengths = np.diff(edges, prepend=0, append=len(data))
        remaining_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        remaining_bytes = to_binary_array(
            remaining_bytes,
            bounds - lengths_to_offsets(end - start)[spans.offsets.to_numpy()],
        )
        columns = [batch["doc_id"], np.diff(bounds), spans, remaining_bytes]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "spans", "kept"])

"""Detects benchmark contamination in training documents, using a suffix array per shard.

Each task splits its documents into shards, sorts each shard's word suffixes, and binary-searches
for every benchmark suffix one word at a time until no match remains. This gives the length and
position of each suffix's longest exact match. No text is shuffled.

The benchmark is broadcast in blocks of bounded size, and the corpus is scanned once per block.
Each block's suffixes are also sorted, to improve memory locality between consecutive searches.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tickwright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    ranges,
    split_batches,
)
from tickwright.llm.tables import (
    select_document_texts,
    filter_by_id,
    deduplicate_by_id,
    stored,
)
from tickwright.llm.words import NON_ALPHANUMERIC, split_words

SHARD_BYTES = 1500 << 10
# A block uses 12 bytes of worker memory per word, and its suffixes are searched in batches.
BLOCK_BYTES, SUFFIXES_AT_ONCE = 32 << 20, 1 << 18
MATCHES_SCHEMA = "doc_id long, n_words long, hits array<long>, items array<string>, longest long, location long"
# Terminates each text and replaces words outside the benchmark vocabulary. No match can span it.
SEPARATOR_TOKEN = 0


def benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find exact matches per ``doc_id`` against a benchmark of ``text`` and ``item_id`` rows.

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A to Z lowercased. A window
    is ``window`` consecutive words of an item, or the whole item if it is shorter. The output has
    ``n_words``; ``hits``, the zero-based positions of the words covered by a matching window;
    ``items``, the ids of the matching items as sorted strings; and the word count and position of
    the first ``longest_match`` that contains a window (0 and null if there is none).

    Null text in either input has no words, and a null ``item_id`` becomes the empty string.
    Documents with a null id are dropped, duplicate ids count once, and other columns are ignored.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_document_texts(docs_df)
    match_dfs = [
        _find_matches(texts, block)
        for block in _blocks(benchmark_df, window, block_bytes)
    ]

    def merge_arrays(col_name: str) -> Column:
        return array_sort(array_distinct(flatten(collect_list(col_name)))).alias(
            col_name
        )

    best_match = F.max(struct("longest", (-col("location")).alias("early")))
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            merge_arrays("hits"),
            merge_arrays("items"),
            best_match.longest.alias("longest_match"),
            when(best_match.longest > 0, -best_match.early).alias("longest_match_at"),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    docs_df = deduplicate_by_id(docs_df, "doc_id")
    contaminated_df = benchmark_matches(docs_df, benchmark_df, window).filter(
        col("longest_match") > 0
    )
    return filter_by_id(
        docs_df, stored(contaminated_df.select("doc_id"), "contaminated"), keep=False
    )


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, comparing up to the next ``SEPARATOR_TOKEN``."""
    size = len(tokens)
    order = np.sort(tokens << 32 | np.arange(size)) & 0xFFFFFFFF
    is_group_start = (np.diff(tokens[order], prepend=-1) > 0) | (
        tokens[order] == SEPARATOR_TOKEN
    )
    rank = np.empty(size, np.int64)
    tied_indices = np.arange(size)
    step = 1
    while len(tied_indices):
        rank[order[tied_indices]] = np.maximum.accumulate(tied_indices * is_group_start)
        tied_indices = tied_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        suffixes = order[tied_indices]
        keys = rank[suffixes] * size + rank[suffixes + step]
        key_order = np.argsort(keys)
        order[tied_indices], is_group_start, step = (
            suffixes[key_order],
            np.diff(keys[key_order], prepend=-1) > 0,
            2 * step,
        )
    return order


class _BenchmarkBlock:
    """Benchmark items encoded as one array of tokens, which are 1-based ``vocabulary`` indices.

    ``needed`` holds each item's window length, and ``suffixes`` holds the suffix array in batches.
    """

    def __init__(self, items: pa.Table, window: int) -> None:
        words, lengths = split_words(items["text"].combine_chunks(), NON_ALPHANUMERIC)
        encoded = words.dictionary_encode()
        tokens = _insert_separators(encoded.indices, lengths)
        order = build_suffix_array(tokens).astype(np.int32)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.tokens = tokens.astype(np.int32)
        self.item_of = segment_ids(lengths + 1).astype(np.int32)
        self.needed = np.minimum(lengths, window)
        self.suffixes = np.array_split(order, len(order) // SUFFIXES_AT_ONCE + 1)


class _DocumentShard:
    """Documents encoded as one token array using a block's vocabulary, with its suffix array."""

    def __init__(self, texts: pa.Array, block: _BenchmarkBlock) -> None:
        words, self.lengths = split_words(texts, NON_ALPHANUMERIC)
        self.tokens = _insert_separators(
            pc.index_in(words, block.vocabulary), self.lengths
        )
        self.order = build_suffix_array(self.tokens)

    def matches(
        self, block: _BenchmarkBlock
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (match length, benchmark suffixes still matching, range starts, range sizes)."""
        for suffixes in block.suffixes:
            low = np.zeros(len(suffixes), np.int64)
            size = np.full(len(suffixes), len(self.order))
            length = 0
            while len(suffixes):
                is_match, low, size = self._narrow(
                    low, size, length, block.tokens[suffixes + length]
                )
                suffixes, length = suffixes[is_match], length + 1
                yield length, suffixes, low, size

    def _narrow(
        self, low: np.ndarray, size: np.ndarray, depth: int, next_tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the ranges that match their next token, and the matching subranges.

        Range start and token are packed into one key, so all binary searches share a sorted array.
        """
        is_run_start = _run_start_mask(low)
        unique_lows = low[is_run_start]
        unique_sizes = size[is_run_start]
        suffix_indices = ranges(unique_lows, unique_sizes)
        keys = (
            np.repeat(unique_lows, unique_sizes) << 32
            | self.tokens[self.order[suffix_indices] + depth]
        )
        starts = np.flatnonzero(_run_start_mask(keys))
        keys = keys[starts]
        search_keys = low << 32 | next_tokens
        key_indices = np.searchsorted(keys, search_keys)
        is_match = (keys.take(key_indices, mode="clip") == search_keys) & (
            next_tokens != SEPARATOR_TOKEN
        )
        key_indices = key_indices[is_match]
        return (
            is_match,
            suffix_indices[starts][key_indices],
            np.diff(starts, append=len(suffix_indices))[key_indices],
        )


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def _insert_separators(codes: pa.Array, lengths: np.ndarray) -> np.ndarray:
    return np.insert(
        codes.fill_null(-1).to_numpy().astype(np.int64) + 1,
        np.cumsum(lengths),
        SEPARATOR_TOKEN,
    )


def _blocks(
    benchmark_df: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    filled_cols = [
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("item_id", "text")
    ]
    items_df = benchmark_df.select(*filled_cols).distinct()
    total_bytes = (
        items_df.select(F.sum(octet_length(concat(*items_df.columns)))).first()[0] or 0
    )
    num_blocks = total_bytes // block_bytes + 1
    for block_index in range(num_blocks):
        in_block = pmod(xxhash64(*items_df.columns), lit(num_blocks)) == block_index
        yield _BenchmarkBlock(items_df.filter(in_block).toArrow(), window)


def _find_matches(texts: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    broadcast_block = texts.sparkSession.sparkContext.broadcast(block)

    def search_partition(batches: Batches) -> Batches:
        return (
            _search_shard(docs, broadcast_block.value)
            for docs in split_batches(batches, SHARD_BYTES)
        )

    matches_df = stored(
        texts.mapInArrow(search_partition, MATCHES_SCHEMA), "benchmark-matches"
    )
    broadcast_block.destroy()
    return matches_df


def _search_shard(docs: pa.RecordBatch, block: _BenchmarkBlock) -> pa.RecordBatch:
    shard = _DocumentShard(docs["text"], block)
    doc_by_position = segment_ids(shard.lengths + 1)
    min_window = block.needed.min(where=block.needed > 0, initial=len(block.tokens))
    match_lengths = np.zeros(len(shard.tokens), np.int64)
    pairs = [np.empty(0, np.int64)]
    for length, suffixes, low, size in shard.matches(block):
        if length < min_window:
            continue
        items = block.item_of[suffixes]
        covers_window = block.needed[items] <= length
        items = items[covers_window]
        low = low[covers_window]
        size = size[covers_window]
        # For a given length, the ranges of two benchmark suffixes are identical or disjoint.
        is_run_start = _run_start_mask(low)
        match_starts = shard.order[ranges(low[is_run_start], size[is_run_start])]
        match_lengths[match_starts] = np.maximum(match_lengths[match_starts], length)
        if (is_window_length := block.needed[items] == length).any():
            range_ids = np.cumsum(is_run_start)[is_window_length] - 1
            pairs.append(
                _pack_doc_item_pairs(
                    segment_ids(size[is_run_start]),
                    doc_by_position[match_starts],
                    range_ids,
                    items[is_window_length],
                )
            )

    doc_offsets = lengths_to_offsets(shard.lengths + 1)
    positions = np.arange(len(match_lengths))
    hits = np.flatnonzero(np.maximum.accumulate(positions + match_lengths) > positions)
    doc_indices, item_indices = np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)
    best_matches = np.minimum.reduceat(
        -match_lengths << 32 | positions, doc_offsets[:-1]
    )
    columns = [
        docs["doc_id"],
        shard.lengths,
        to_list_array(
            hits - doc_offsets[doc_by_position[hits]],
            np.searchsorted(hits, doc_offsets),
        ),
        to_list_array(
            block.item_ids.take(item_indices),
            np.searchsorted(doc_indices, np.arange(len(docs) + 1)),
        ),
        -(best_matches >> 32),
        (best_matches & 0xFFFFFFFF) - doc_offsets[:-1],
    ]
    return pa.record_batch(columns, MATCHES_SCHEMA.split()[::2])


def _pack_doc_item_pairs(
    doc_range_ids: np.ndarray,
    doc_indices: np.ndarray,
    item_range_ids: np.ndarray,
    item_indices: np.ndarray,
) -> np.ndarray:
    """Join documents and items on their suffix array range, packing each pair into one integer."""
    doc_range_ids, doc_indices = np.divmod(
        np.unique(doc_range_ids << 32 | doc_indices), 1 << 32
    )
    item_range_ids, item_indices = np.divmod(
        np.unique(item_range_ids << 32 | item_indices), 1 << 32
    )
    counts = np.bincount(doc_range_ids)
    matched_docs = doc_indices[
        ranges(lengths_to_offsets(counts)[item_range_ids], counts[item_range_ids])
    ]
    return matched_docs << 32 | np.repeat(item_indices, counts[item_range_ids])

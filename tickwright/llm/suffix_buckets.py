"""Task-level routines for a sparse suffix array: suffix selection and per-bucket sorting.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* (minimizer) is
the position, among its first ``reach``, whose eight bytes have the lowest hash. Equal windows have
anchors at equal offsets, and adjacent windows usually share one, so only the suffixes at anchors
need sorting. Each suffix is shuffled with its *context*: the run of windows that it anchors.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tickwright.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
)
from tickwright.llm.repeats import duplicate_masks

# The anchor is ``back`` bytes after the ``first`` of its ``windows``. ``key`` hashes the ``lead``
# bytes starting at the anchor. A non-zero ``periodic`` is the number of bytes, starting at the
# first window, that are already known to be repeated.
ANCHOR_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8")]
    + [(name, "<i4") for name in ("first", "windows", "back", "periodic")]
)
WINDOWS_PER_BATCH = 1 << 17
MAX_REACH = 256


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` bytes over texts."""

    length: int

    @property
    def reach(self) -> int:
        limit = min(2 * self.length // 3, self.length - 7, MAX_REACH)
        return 1 << max(limit, 1).bit_length() - 1

    @property
    def lead(self) -> int:
        """The number of bytes, starting at an anchor, that all of its windows contain."""
        return self.length - self.reach + 1

    def anchors(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield ``ANCHOR_DTYPE`` records covering each window once, except inside periodic runs."""
        data, offsets = flatten_bytes(texts)
        boundaries = np.concatenate([offsets, offsets - self.length + 1])
        for start in range(0, len(data) - self.length + 1, WINDOWS_PER_BATCH):
            chunk = data[start : start + WINDOWS_PER_BATCH + self.length - 1]
            anchors = self._lowest_hash(chunk)
            is_split = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            is_split[
                boundaries[(boundaries >= start) & (boundaries < start + len(anchors))]
                - start
            ] = True
            splits = np.flatnonzero(is_split)
            doc_index = np.searchsorted(offsets, start + splits[:-1], "right") - 1
            in_bounds = start + splits[:-1] + self.length <= offsets[doc_index + 1]
            first, doc_index = splits[:-1][in_bounds], doc_index[in_bounds]

            text, prefix_len = chunk.tobytes(), self.lead
            keys = [
                xxhash.xxh3_64_intdigest(text[pos : pos + prefix_len])
                for pos in anchors[first].tolist()
            ]
            records = np.zeros(len(first), ANCHOR_DTYPE)
            records["key"] = np.array(keys, np.uint64).view(np.int64)
            records["doc_id"] = doc_ids.to_numpy()[doc_index]
            records["first"] = start + first - offsets[doc_index]
            records["windows"], records["back"] = (
                np.diff(splits)[in_bounds],
                anchors[first] - first,
            )
            yield self._thinned(records, first, text)

    def judge_bucket(
        self,
        contexts: Sequence[bytes],
        anchor_offsets: Sequence[int],
        splitters: Sequence[bytes],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flag windows duplicated in a bucket, and those that may be duplicated past its splitters.

        Both masks are indexed by suffix and by the distance from the window's start to the anchor.
        Two windows are equal if their suffixes share a long enough prefix, and so do their reversed
        preceding bytes. Both checks use the longest common prefix (LCP) array of a sorted order.
        At a splitter, only one representative of each set of equal windows is flagged.
        """
        suffixes = [
            context[offset:] for context, offset in zip(contexts, anchor_offsets)
        ]
        reversed_prefixes = [
            context[:offset][::-1] for context, offset in zip(contexts, anchor_offsets)
        ]
        suffix_rank, suffix_lcp = _rank_strings([*suffixes, *splitters], self.length)
        prefix_rank, prefix_lcp = _rank_strings(reversed_prefixes, self.reach)
        min_distance = self.length - np.array(list(map(len, suffixes)))
        max_distance = np.array(anchor_offsets)

        is_duplicate, at_boundary = np.zeros((2, self.reach, len(contexts)), bool)
        for distance in range(self.reach):
            rows = np.flatnonzero(
                (min_distance <= distance) & (distance <= max_distance)
            )
            suffix_group = lengths_to_offsets(suffix_lcp < self.length - distance)[
                suffix_rank
            ]
            prefix_group = lengths_to_offsets(prefix_lcp < distance)[prefix_rank[rows]]
            is_duplicate[distance, rows], is_redundant = duplicate_masks(
                suffix_group[rows] * len(contexts) + prefix_group
            )
            for splitter in suffix_group[len(contexts) :]:
                at_boundary[
                    distance, rows[(suffix_group[rows] == splitter) & ~is_redundant]
                ] = True
        return is_duplicate.T, at_boundary.T

    def _thinned(
        self, records: np.ndarray, starts: np.ndarray, text: bytes
    ) -> np.ndarray:
        """Collapse the identical anchors inside a periodic run like "ababab" to two records."""
        continues_run = (np.diff(records["key"]) == 0) & (
            np.diff(starts) == records["windows"][1:]
        )
        continues_run &= np.diff(records["doc_id"]) == 0
        runs = np.flatnonzero(
            np.diff(continues_run, prepend=False, append=False)
        ).reshape(-1, 2)
        keep_mask = np.ones(len(records), bool)
        for first, last in runs[
            starts[runs[:, 1]] - starts[runs[:, 0]] > 8 * self.length
        ]:
            period = int(records["windows"][last])
            margin = self.length // period + 1
            first, last = first + margin, last - margin
            run = text[starts[first] : starts[last] + period + self.length - 1]
            is_evenly_spaced = (records["windows"][first : last + 1] == period).all()
            if first < last and is_evenly_spaced and run[period:] == run[:-period]:
                records["periodic"][first], keep_mask[first + 1 : last] = (
                    len(run),
                    False,
                )
        return records[keep_mask]

    def _lowest_hash(self, data: np.ndarray) -> np.ndarray:
        """Find each window's anchor with a sliding minimum whose span doubles at each step."""
        count = len(data) - self.length + self.reach
        hashes = sliding_uint64(data)[:count] * GOLDEN >> 32
        minima = hashes << 32 | np.arange(count, dtype=np.uint64)
        for power in range(self.reach.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << power)], minima[1 << power :])
        return minima.astype(np.uint32)


def multikey_quicksort(words: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each segment is three-way partitioned around a pivot in one column, and only the equal partition
    advances to the next column. Each step is vectorized across all segments.
    """
    order = np.arange(len(words))
    positions = np.arange(len(words))
    sizes = np.array([len(words)])
    depth = np.zeros(len(words), int)
    rng = np.random.default_rng(0)
    while len(positions):
        rows = order[positions]
        values = words[rows, depth]
        pivots = np.repeat(
            values[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)], sizes
        )
        partition = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (values >= pivots)
            + (values > pivots)
        )
        perm = np.argsort(partition, kind="stable")
        order[positions], partition, depth = (
            rows[perm],
            partition[perm],
            (depth + (values == pivots))[perm],
        )
        unsorted = (np.bincount(partition)[partition] > 1) & (depth < words.shape[1])
        positions = positions[unsorted]
        depth = depth[unsorted]
        sizes = np.bincount(partition[unsorted])
        sizes = sizes[sizes > 0]
    return order


def _rank_strings(
    strings: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each zero-padded string and the LCP array of the sorted order."""
    width += -width % 8
    padded = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    order = multikey_quicksort(padded.view(">u8").astype(np.uint64))
    padded = padded[order]
    differs = padded[1:] != padded[:-1]
    return np.argsort(order), np.where(
        differs.any(axis=1), differs.argmax(axis=1), width
    )

"""PartEnum signatures: two sets that meet the similarity threshold always share a signature.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Within a band of set
sizes, a Jaccard threshold bounds the Hamming distance k between two sets. The hash domain is
partitioned into more than k / 2 groups, and each group into parts. Some group then holds at most
one difference, so the sets agree on that group once one of its parts is excluded. A signature is
the content of such a subset of parts.

Not all signatures need to be joined. It takes one difference to invalidate any of a group's
signatures and two to invalidate all, so a set can prune its most frequent ones as long as the rest
tolerate k differences. This stops boilerplate shared by many documents from producing candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from tickwright.llm.arrays import lengths_to_offsets, mix64, segment_ids, ranges
from tickwright.operators.joins import lookup_join

# ``slot`` is twice the group index, plus one in the upper band. ``alive`` counts the group's
# non-empty signatures. ``spare`` is the pruning budget: how many differences beyond k it takes to
# invalidate all of the set's signatures.
SIGNATURE_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("slot", "<i4"),
        ("spare", "<i4"),
        ("alive", "i1"),
    ]
)
BAND_GROWTH = 1.5
# Using more groups than the minimum allows frequent signatures to be pruned.
GROUP_SURPLUS, EXTRA_GROUPS = 1.25, 3


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for Jaccard similarity >= ``percent``, with ``parts`` parts per group."""

    percent: int = 80
    parts: int = 3

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 2 <= self.parts <= 100):
            raise ValueError("percent must be from 1 to 100, and parts from 2 to 100")

    def expected_signatures(self, size: Column) -> Column:
        """Return a high estimate of a set's signature count, used to size the shuffle."""
        num_groups = (
            size * GROUP_SURPLUS * (100 - self.percent) / (100 + self.percent)
            + EXTRA_GROUPS
        )
        return num_groups * self.parts * (1 + BAND_GROWTH)

    def sign(
        self, doc_ids: np.ndarray, elements: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Compute ``SIGNATURE_DTYPE`` records for concatenated sets of 64-bit hashes.

        Empty sets produce no signatures.
        """
        set_indices, is_upper, band_max = self._bands(sizes)
        size = sizes[set_indices]
        num_groups = (self._differences(band_max, band_max) * GROUP_SURPLUS / 2).astype(
            np.int64
        ) + EXTRA_GROUPS
        group_offsets = lengths_to_offsets(num_groups)
        group_to_entry = segment_ids(num_groups)

        hashes = elements[ranges(lengths_to_offsets(sizes)[set_indices], size)]
        part = (hashes >> 33).astype(np.int64) * np.repeat(
            num_groups * self.parts, size
        ) >> 31
        sums = np.zeros((group_offsets[-1], self.parts), np.uint64)
        np.add.at(
            sums.ravel(),
            part + np.repeat(group_offsets[:-1] * self.parts, size),
            hashes,
        )
        subsets = sum(sums.T)[:, None] - sums

        # Empty subsets are the most frequent signatures; emit them only for the few sets that
        # have no pruning budget.
        emit_mask = subsets != 0
        num_nonempty = sum(emit_mask.T)
        diffs_to_invalidate = np.add.reduceat(
            np.minimum(num_nonempty, 1) + (num_nonempty == self.parts),
            group_offsets[:-1],
        )
        max_match_size = np.minimum(band_max, size * 100 // self.percent)
        prune_budget = np.maximum(
            diffs_to_invalidate - self._differences(size, max_match_size), 0
        )
        emit_mask[prune_budget[group_to_entry] == 0] = True

        indices = np.flatnonzero(emit_mask)
        group = indices // self.parts
        entry = group_to_entry[group]
        subset_id = (
            indices + ((band_max << 32) - group_offsets[:-1] * self.parts)[entry]
        ).astype(np.uint64)
        records = np.empty(len(indices), SIGNATURE_DTYPE)
        records["key"] = mix64(subsets.ravel()[indices] + subset_id).view(np.int64)
        records["doc_id"], records["spare"] = (
            doc_ids[set_indices][entry],
            prune_budget[entry],
        )
        records["slot"] = 2 * group + (is_upper - 2 * group_offsets[:-1])[entry]
        records["alive"] = num_nonempty[group]
        return records

    def meetings(self, signatures: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with the blocking key (``meeting``) of every unpruned signature.

        Similar sets share at least one block. A block's key is the lowest id with the signature, so
        near-duplicates, which share hundreds of signatures, fall into only a few blocks.
        ``n_signatures`` counts the document's signatures that map to the block. Signatures that
        occur only once may be omitted from the input.
        """
        frequencies = signatures.groupBy("key").agg(
            count("*").alias("holders"), F.min("doc_id").alias("meeting")
        )
        shared = lookup_join(
            signatures, frequencies.filter(col("holders") > 1), ["key"]
        ).drop("key")
        frequent_first = desc("holders"), desc("meeting")
        rank = row_number().over(
            Window.partitionBy("doc_id", "slot").orderBy(*frequent_first)
        )
        ranked = shared.repartition("doc_id").withColumn("nth", rank)
        is_first_in_full_group = (col("nth") == 1) & (col("alive") == self.parts)
        prune_cost = is_first_in_full_group.cast("int") + (
            col("nth") == col("alive")
        ).cast("int")
        band_window = Window.partitionBy("doc_id", col("slot") % 2).orderBy(
            *frequent_first
        )
        flagged = ranked.withColumn(
            "needed", F.sum(prune_cost).over(band_window) >= col("spare")
        )
        doc_blocks = flagged.filter("needed").groupBy("doc_id", "meeting")
        return doc_blocks.agg(count("*").alias("n_signatures"))

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each set to its own size band, and to the next if a similar set could fall there.

        Returns the set index, upper-band flag and maximum band size of each (set, band) entry.
        """
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(math.ceil(bounds[-1] * max(BAND_GROWTH, 100 / self.percent)))
        own_band, highest_band = (
            np.searchsorted(bounds, s) for s in (sizes, sizes * 100 // self.percent)
        )
        set_indices, is_upper = np.nonzero(
            np.column_stack([sizes > 0, highest_band > own_band])
        )
        return set_indices, is_upper, np.array(bounds)[own_band[set_indices] + is_upper]

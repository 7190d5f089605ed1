"""Find rare duplicate keys among records too numerous to shuffle as individual rows.

Tasks pack their records, numpy structured arrays whose first field is the hash ``key``, into one
binary value per bin of keys. That costs about the bytes of the key, and little time in the JVM. A
key duplicated within a batch is flagged map-side as ``settled`` and sent to its own bin only once,
so hot keys cause no skew. A retried task must pack the same batches, so its input order has to be
deterministic.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tickwright.llm.arrays import Batches, mix64
from tickwright.llm.tables import group_round_robin
from tickwright.session import get_shuffle_partitions

PACKED_SCHEMA = "bin long, settled boolean, records binary"
RECORDS_PER_BATCH = 250_000
RECORDS_PER_BIN = 500_000


def bin_count(spark: SparkSession, num_records: float) -> int:
    """Choose a bin count so each bin fits in task memory and bins spread evenly over partitions."""
    num_partitions = get_shuffle_partitions(spark)
    return num_partitions * (int(num_records / RECORDS_PER_BIN / num_partitions) + 1)


def pack(chunks: Iterable[np.ndarray], bins: int) -> Batches:
    """Pack arrays of records into Arrow batches with ``PACKED_SCHEMA``."""
    buffer: list[np.ndarray] = []
    for chunk in filter(len, chunks):
        buffer.append(chunk)
        if sum(map(len, buffer)) >= RECORDS_PER_BATCH:
            yield _pack_batch(np.concatenate(buffer), bins)
            buffer = []
    if buffer:
        yield _pack_batch(np.concatenate(buffer), bins)


def find_duplicate_records(packed: DataFrame, dtype: np.dtype) -> DataFrame:
    """Return one row per record whose key occurs more than once, with the fields as columns."""

    def to_table(records: np.ndarray) -> pa.Table:
        return pa.table(
            {name: np.ascontiguousarray(records[name]) for name in dtype.names}
        )

    def select_duplicates(table: pa.Table) -> pa.Table:
        values = table["records"].to_pylist()
        planes = [
            np.frombuffer(value, np.uint8).reshape(dtype.itemsize, -1)
            for value in values
        ]
        records = np.ascontiguousarray(np.hstack(planes).T).view(dtype).ravel()
        is_known_duplicate = np.repeat(
            table["settled"].to_numpy(), [plane.shape[1] for plane in planes]
        )
        return to_table(
            records[is_known_duplicate | duplicate_masks(records["key"])[0]]
        )

    schema = from_arrow_schema(to_table(np.empty(0, dtype)).schema)
    return group_round_robin(packed, "bin").applyInArrow(select_duplicates, schema)


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but one occurrence of each."""
    keys = np.ascontiguousarray(keys)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    equal_pairs = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[equal_pairs + 1]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[equal_pairs]] = True
    return is_duplicate, is_redundant


def _pack_batch(records: np.ndarray, bins: int) -> pa.RecordBatch:
    is_duplicate, is_redundant = duplicate_masks(records["key"])
    raw = records.view(np.uint8).reshape(len(records), -1)
    hashes = np.ascontiguousarray(raw[:, :8]).view(np.uint64).ravel()
    bin_ids = (
        mix64(hashes + np.arange(len(records), dtype=np.uint64) * is_redundant) % bins
    )
    sort_keys = np.sort(
        (bin_ids * 2 + is_duplicate) << 32 | np.arange(len(records), dtype=np.uint64)
    )
    group_ids = (sort_keys >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    # Byte planes make the similar high bytes of ids adjacent, which improves shuffle compression.
    planes = raw.take(sort_keys.astype(np.uint32), axis=0).T
    values = [
        planes[:, start:end].tobytes()
        for start, end in pairwise([*starts, len(records)])
    ]
    columns = {
        "bin": group_ids[starts] // 2,
        "settled": group_ids[starts] % 2 == 1,
        "records": values,
    }
    return pa.record_batch(columns)

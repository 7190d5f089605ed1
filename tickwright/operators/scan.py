"""Sequential scans for recurrences that cannot be expressed with window functions."""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tickwright.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_fn: Callable[[Batches], Batches],
    schema: StructType,
    input_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``scan_fn`` once per key with that key's sorted rows as an iterator of Arrow batches.

    Spark does the sorting and may spill, so no group has to fit in memory. Each key is still
    processed by one task, so pass aggregated bars or include a slice number in the keys. Keys must
    not be null. If ``input_cols`` is given, only the keys and those columns leave the JVM.
    """

    def scan_partition(batches: Batches) -> Batches:
        chunks = (chunk for batch in batches for chunk in split_by_key(batch, keys))
        for _, group in groupby(chunks, key=itemgetter(0)):
            yield from scan_fn(batch for _, batch in group)

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    columns = dict.fromkeys([*keys, *(input_cols or df.columns)])
    sorted_df = partitioned_df.sortWithinPartitions(*keys, *order_by).select(*columns)
    return sorted_df.mapInArrow(scan_partition, schema)


def split_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the key values and sub-batch for each run of consecutive rows with equal keys."""
    is_run_start = np.zeros(len(batch), dtype=bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    for start, end in pairwise([*np.flatnonzero(is_run_start), len(batch)]):
        yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]


def with_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return the batch with the given columns appended."""
    for name, values in columns.items():
        batch = batch.append_column(name, pa.array(values))
    return batch

"""Helpers for the corpus operators: intermediate tables, document ids and prefix sums."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    to_json,
)

from tickwright.session import settings, get_shuffle_partitions
from tickwright.storage.location import (
    Location,
    materialize,
    create_workspace,
    generate_unique_name,
)

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are not needed once a table is written, so delete them immediately instead of at
# the next garbage collection. Small Arrow batches limit Python worker memory.
WRITE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}
MAX_BROADCAST_IDS = 1_000_000


def write_table(rows: DataFrame, location: Location) -> DataFrame:
    """Materialize rows to a new Parquet directory and return a DataFrame that reads from it."""
    with settings(rows.sparkSession, WRITE_CONFIG):
        rows.write.parquet(location.path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)


def published(rows: DataFrame, folder: Location, name: str) -> DataFrame:
    """Like ``write_table``, but stage the table and move it to ``folder / name`` once complete."""
    write_table(rows, staging_dir := folder / "_drafts" / generate_unique_name())
    staging_dir.move_to(folder / name)
    return rows.sparkSession.read.schema(rows.schema).parquet((folder / name).path)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows to shared storage so that they survive executor loss."""
    return write_table(rows, create_workspace(rows.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    workspace = create_workspace(spark, purpose)
    try:
        yield lambda rows: write_table(rows, workspace / generate_unique_name())
    finally:
        workspace.remove()


def deduplicate_by_id(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per id, dropping rows with a null id.

    The row kept depends only on row content. If the ids are already unique, the only cost is one
    scan of the id column. Duplicates are resolved separately and materialized, so that work runs
    once however often the result is read.
    """
    rows = rows.filter(col(key).isNotNull())
    duplicate_ids = rows.groupBy(key).count().filter(col("count") > 1)
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = stored(duplicate_ids, "shared-ids")
    duplicate_rows = filter_by_id(rows, duplicate_ids, key, keep=True).select(
        struct("*").alias("row")
    )
    max_hash_row = max_by("row", sha2(to_json("row"), 256)).alias("row")
    deduplicated = (
        duplicate_rows.groupBy(col("row")[key]).agg(max_hash_row).select("row.*")
    )
    return filter_by_id(rows, duplicate_ids, key, keep=False).union(
        materialize(deduplicated)
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (empty if null) and apply ``deduplicate_by_id``."""
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    return deduplicate_by_id(docs.select(col("doc_id").cast("long"), text), "doc_id")


def filter_by_id(
    rows: DataFrame, id_table: DataFrame, key: str = "doc_id", *, keep: bool
) -> DataFrame:
    """Keep or drop the rows whose id is in a materialized table.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling the texts.
    """
    ids = id_table.select(key)
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = broadcast(ids)
    ids = ids.withColumnRenamed(key, join_key := f"id_{generate_unique_name()}")
    return rows.join(
        ids, col(key) == col(join_key), "left_semi" if keep else "left_anti"
    )


def group_round_robin(rows: DataFrame, *key_columns: str) -> GroupedData:
    """Group by consecutive integer keys, partitioned round-robin as hashing few keys causes skew."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    with_partition_id = rows.withColumn(
        "_turn", pmod(sum(map(col, key_columns)), lit(num_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "_turn").groupBy(
        "_turn", *key_columns
    )


def with_exclusive_prefix_sum(
    rows: DataFrame, order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add the sum of ``amount`` over all preceding rows, without a single-partition sort.

    Range partitioning uses sampling, so the partitioned rows are materialized to keep a retry from
    changing the boundaries. Only the range totals, one per shuffle partition, are moved to a single
    partition and broadcast.
    """
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *order
    )
    partitioned = partitioned.withColumns(
        {"_range": spark_partition_id(), "_amount": amount}
    )
    materialized = stored(partitioned, "ranges")
    range_totals = materialized.groupBy("_range").agg(F.sum("_amount").alias("_amount"))

    def sum_preceding(window: Window) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_amount").over(cumulative_window) - col("_amount")

    range_offsets = range_totals.select(
        "_range", sum_preceding(Window.orderBy("_range")).alias("_carried")
    )
    local_sums = materialized.withColumn(
        name, sum_preceding(Window.partitionBy("_range").orderBy(*order))
    )
    joined = local_sums.join(broadcast(range_offsets), "_range")
    return joined.select(*rows.columns, (col(name) + col("_carried")).alias(name))

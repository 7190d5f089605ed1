import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tests.llm import corpus
from tests.support.plans import get_physical_plan
from tickwright.llm import repeats, tables
from tickwright.llm.__main__ import main
from tickwright.llm.arrays import mix64

RECORD_DTYPE = np.dtype([("key", "<i8"), ("id", "<i4")])


def test_finds_hot_key_duplicates_without_bin_skew(spark):
    records = np.empty(90_000, RECORD_DTYPE)
    records["id"] = ids = np.arange(len(records))
    records["key"] = mix64(np.where(ids % 3 == 0, 0, ids % 89_001)).view(np.int64)

    def pack_partition(batches):
        for task_id in (
            task_id for batch in batches for task_id in batch["id"].to_pylist()
        ):
            yield from repeats.pack([records[task_id::4]], bins=20)

    packed_df = spark.range(4, numPartitions=4).mapInArrow(
        pack_partition, repeats.PACKED_SCHEMA
    )
    bin_sizes = [
        row[1]
        for row in packed_df.groupBy("bin").agg(F.sum(length("records"))).collect()
    ]
    assert max(bin_sizes) < 1.2 * min(bin_sizes)
    duplicate_ids = (
        repeats.find_duplicate_records(packed_df, RECORD_DTYPE)
        .toArrow()["id"]
        .to_pylist()
    )
    assert sorted(duplicate_ids) == ids[(ids % 3 == 0) | (ids % 89_001 < 999)].tolist()


def test_prefix_sum_spans_range_partitions(spark, as_if_large):
    df = spark.range(500).repartition(5)
    prefix_sums = tables.with_exclusive_prefix_sum(df, ["id"], col("id"), "before")
    assert dict(prefix_sums.collect()) == {n: n * (n - 1) // 2 for n in range(500)}


def test_deduplicate_by_id_is_deterministic(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (None, "d")]
    dfs = (
        spark.createDataFrame(ordering, "id long, row string")
        for ordering in (rows, rows[::-1])
    )
    forward, backward = (
        sorted(tables.deduplicate_by_id(df, "id").collect()) for df in dfs
    )
    assert forward == backward and [row.id for row in forward] == [1, 2]


def test_deduplicate_by_id_does_not_shuffle_unique_rows(spark, as_if_large):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "string(id) AS text"
    )
    deduped_df = tables.deduplicate_by_id(df, "key")
    assert deduped_df.count() == 2001 and "hashpartitioning" not in get_physical_plan(
        deduped_df
    )


def test_scratch_tables_are_deleted_on_context_exit(spark, tmp_path, side_table):
    with tables.scratch(spark, "trial") as store:
        stored_df = tables.stored(store(spark.range(3)), "kept")
        assert side_table("trial-*").count() == 3
    assert not list(tmp_path.glob("shared/trial-*")) and stored_df.count() == 3


def test_job_runs_from_command_line(spark, sample_dir, tmp_path):
    main(
        ["url_verdicts", sample_dir, "--output", str(tmp_path / "verdicts")],
        lambda: spark,
    )
    assert len(pq.read_table(tmp_path / "verdicts")) == len(
        corpus.read_rows(sample_dir, "pages")
    )

"""Batch and streaming readers for the Parquet tables in a data directory."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwright.session import is_local
from tickwright.storage.location import Location

# Config key and default for the maximum file bytes read per micro-batch.
BATCH_BYTES_KEY = "spark.tickwright.batchBytes"
DEFAULT_BATCH_BYTES = 32 << 30
# Config key for the number of partitions used to parse payloads; 0 disables repartitioning.
PARSING_TASKS_KEY = "spark.tickwright.parsingTasks"


def get_table_location(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return a table's location, ``<name>.parquet``, which is either a file or a directory."""
    return Location(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(get_table_location(spark, data_dir, name).path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Read a table's existing and future files as a stream; see ``get_batch_options``."""
    schema = read_table(spark, data_dir, name).schema
    options = {} if at_once else get_batch_options(spark)
    return stream_parquet(get_table_location(spark, data_dir, name), schema, options)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the session's limit on file bytes read per micro-batch."""
    return int(spark.conf.get(BATCH_BYTES_KEY, str(DEFAULT_BATCH_BYTES)))


def get_batch_options(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return reader options with a default micro-batch size limit, unless ``overrides`` sets one.

    The limit bounds how much each batch caches and checkpoints progress through a backlog. However,
    files may not be in event-time order, so a stream that drops late rows must read its backlog in
    a single batch.
    """
    limit_keys = {"maxfilespertrigger", "maxbytespertrigger"} & {
        name.lower() for name in overrides or {}
    }
    return {
        **(
            {}
            if limit_keys
            else {"maxBytesPerTrigger": str(get_max_batch_bytes(spark))}
        ),
        **(overrides or {}),
    }


def stream_parquet(
    location: Location, schema: StructType, options: Mapping[str, str]
) -> DataFrame:
    """Read a Parquet file or directory as a stream."""
    path = location.path
    if location.is_file():
        # The streaming file source requires a directory or a glob, so convert the path to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return location.spark.readStream.schema(schema).options(**options).parquet(path)


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition to parallelize parsing when the input has fewer row groups than there are cores.

    ``PARSING_TASKS_KEY`` sets the partition count. By default, a local session uses one partition
    per core and a cluster skips the shuffle.
    """
    spark = df.sparkSession
    default = spark.sparkContext.defaultParallelism if is_local(spark) else 0
    num_partitions = int(spark.conf.get(PARSING_TASKS_KEY, str(default)))
    return df.repartition(num_partitions) if num_partitions else df

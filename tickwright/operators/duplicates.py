"""Detect and remove duplicate trades caused by resends, retried batches or exact row copies."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_and,
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lit,
    struct,
    xxhash64,
)

from tickwright.functions.clock import interval_index, to_micros, micros_between
from tickwright.functions.trade import fingerprint
from tickwright.schemas import TRADE_SCHEMA
from tickwright.session import cached, get_shuffle_partitions

SplitFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

# A trade's content key. The timestamp comes first because that is the fastest order to sort by.
_CONTENT_COLUMNS = ("trade_timestamp", "symbol", "price", "volume", "trade_conditions")
MAX_BROADCAST_HASHES = 1_000_000


@contextmanager
def possible_copies(uuids: DataFrame) -> Iterator[SplitFn]:
    """Yield a function that splits rows into those unique in ``uuids`` and duplicate candidates.

    Only uuid hashes are shuffled. Hash collisions produce false positives, so the caller must
    compare candidates by uuid. If too many hashes repeat to broadcast, all rows are candidates.
    """
    uuid_hash = xxhash64("uuid")
    hash_counts = uuids.groupBy(uuid_hash.alias("uuid_hash")).count()
    duplicate_hashes = hash_counts.filter("count > 1").select("uuid_hash")
    with cached(
        duplicate_hashes.coalesce(get_shuffle_partitions(uuids.sparkSession))
    ) as cached_hashes:
        if cached_hashes.count() > MAX_BROADCAST_HASHES:
            yield lambda df: (df.filter(lit(False)), df)
        else:
            broadcast_hashes = broadcast(cached_hashes)
            join_condition = uuid_hash == col("uuid_hash")
            yield lambda df: (
                df.join(broadcast_hashes, join_condition, "anti"),
                df.join(broadcast_hashes, join_condition, "semi"),
            )


def deduplicate_by_content(trades: DataFrame) -> DataFrame:
    """Keep the earliest ingested row per content key, adding its fingerprint and row count.

    Distinct trades with identical content are merged, since the feed cannot distinguish them.
    """
    first_ingested = F.min(struct("ingest_timestamp", "uuid"))
    return (
        trades.groupBy(*_CONTENT_COLUMNS)
        .agg(first_ingested.alias("first"), count("*").alias("copies"))
        .select(
            fingerprint().alias("fingerprint"),
            *TRADE_SCHEMA.names,
            "first.uuid",
            "first.ingest_timestamp",
            "copies",
        )
    )


def sightings(
    trades: DataFrame, dedup_state: DataFrame, horizon: timedelta
) -> DataFrame:
    """Return the first row and ``last_seen`` time per content key and ``horizon``-sized time bucket.

    ``is_fresh`` is true if no duplicate was ingested within the horizon before that first row,
    either in ``trades`` or in ``dedup_state``, which holds earlier keys with their ``last_seen``.
    Later rows in a bucket are always within the horizon of the first and cannot be fresh, so
    duplicates are partially aggregated to one row per bucket before the shuffle.
    """
    buckets = (
        trades.groupBy(
            *_CONTENT_COLUMNS, interval_index("ingest_timestamp", horizon).alias("cell")
        )
        .agg(
            F.min(struct("ingest_timestamp", "uuid")).alias("first"),
            F.max("ingest_timestamp").alias("last_seen"),
        )
        .unionByName(dedup_state, allowMissingColumns=True)
    )
    ordered_window = Window.partitionBy(*_CONTENT_COLUMNS).orderBy(
        asc_nulls_first("cell")
    )
    gap_micros = micros_between(
        lag("last_seen").over(ordered_window), "first.ingest_timestamp"
    )
    is_fresh = isnotnull("first") & (
        gap_micros.isNull() | (gap_micros > to_micros(horizon))
    )
    return buckets.select(
        *TRADE_SCHEMA.names, "first.*", "last_seen", is_fresh.alias("is_fresh")
    )


def find_duplicated_batches(trades: DataFrame) -> DataFrame:
    """Find ingest batches in which every content key has multiple uuids, which indicates a retry."""
    return (
        trades.groupBy("ingest_timestamp", *_CONTENT_COLUMNS)
        .agg(count("*").alias("rows"), count_distinct("uuid").alias("uuids"))
        .groupBy("ingest_timestamp")
        .agg(
            F.sum("rows").alias("stored_rows"),
            F.sum("uuids").alias("uuid_count"),
            count("*").alias("content_count"),
            bool_and(col("uuids") > 1).alias("doubled"),
        )
        .filter("doubled")
        .drop("doubled")
    )

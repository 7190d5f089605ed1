"""Maintenance of the summary tables: rebuild, repair, compaction and upserts."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, try_divide, when

from tickwright.functions.trade import trade_date
from tickwright.operators.joins import lookup_join
from tickwright.operators.messages import with_ingest_metadata
from tickwright.operators.summary import SUMMARY_KEY, get_latest_revisions, summarize
from tickwright.schemas import (
    LONG,
    SUMMARY_SCHEMA,
    SUMMARY_GROUP_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from tickwright.storage.batch_table import (
    BatchTable,
    force_evaluation,
    materialize_with_size_stats,
)
from tickwright.storage.location import Location, generate_unique_name
from tickwright.storage.versioned_table import COMPACTED, VersionedTable
from tickwright.streaming.summary import DEFAULT_WATERMARK_DELAY

REBUILT_SUMMARY_SCHEMA = build_schema(SUMMARY_GROUP_SCHEMA, trade_count=LONG)
CURRENT_SUMMARY_SCHEMA = build_schema(SUMMARY_SCHEMA, created_at=TIMESTAMP)

# Relative tolerance for means that differ only because of floating-point summation order.
SUMMATION_TOLERANCE = 1e-9


def rebuild_summary(trades: DataFrame, location: Location) -> DataFrame:
    """Overwrite the summary table at ``location`` with a summary of ``trades`` and return it."""
    table = VersionedTable(location, REBUILT_SUMMARY_SCHEMA)
    table.replace(summarize(trades, trade_count=count("*")))
    return table.read()


def find_missing_or_stale_groups(
    summary_log: DataFrame, trades: DataFrame
) -> DataFrame:
    """Return the recomputed mean of each group whose latest summary row is 'missing' or 'stale'."""
    mean = col("price_volume_multiply")
    stored_mean = col("stored_mean")
    stored = get_latest_revisions(summary_log).select(
        *SUMMARY_KEY, mean.alias("stored_mean"), "uuid"
    )
    is_close = F.abs(try_divide(stored_mean, mean) - 1) <= SUMMATION_TOLERANCE
    mismatch_type = (
        when(isnull("uuid"), "missing")
        .when(mean.eqNullSafe(stored_mean) | is_close, None)
        .otherwise("stale")
    )
    compared = lookup_join(summarize(trades), stored, SUMMARY_KEY, "left").withColumn(
        "fault", mismatch_type
    )
    return compared.filter(isnotnull("fault")).drop("uuid")


def repair_summary(summary: BatchTable, trades: DataFrame) -> DataFrame:
    """Append a new revision for each missing or stale group, and return those groups.

    Pass all trades of the groups to check, and only groups that the stream has already finalized.
    """
    mismatches = materialize_with_size_stats(
        find_missing_or_stale_groups(summary.read(), trades)
    )
    revisions = with_ingest_metadata(mismatches.select(*SUMMARY_GROUP_SCHEMA.names)).to(
        summary.schema
    )
    summary.append(revisions, f"repair-{generate_unique_name()}")
    return mismatches


class CurrentSummaryTable:
    """The latest revision of each summary group, partitioned by trade date."""

    def __init__(self, location: Location):
        self.table = VersionedTable(location, CURRENT_SUMMARY_SCHEMA, trade_date())

    def merge(self, revisions: DataFrame) -> None:
        """Upsert the latest revision of each group. Loads may be replayed or arrive out of order."""
        self.table.merge(
            revisions.withColumn("created_at", col("ingest_timestamp")),
            lambda old, new: get_latest_revisions(
                old.unionByName(new), created_at=F.min("created_at")
            ),
        )

    def read(self) -> DataFrame:
        return self.table.read()


class SummaryLogTable:
    """The append-only summary table, partitioned by trade date so closed days can be compacted."""

    schema = SUMMARY_SCHEMA

    def __init__(self, location: Location):
        self.table = VersionedTable(location, SUMMARY_SCHEMA, trade_date())

    def append(self, revisions: DataFrame, label: str) -> None:
        """Append a micro-batch. A retried batch is written only once."""
        if self.table.has_batch(label):
            force_evaluation(revisions)
        else:
            self.table.commit(self.table.stage(revisions), batch=label)

    def read(self) -> DataFrame:
        return self.table.read()

    def compact(
        self, as_of: datetime, watermark_delay: timedelta = DEFAULT_WATERMARK_DELAY
    ) -> None:
        """Keep only each group's latest row for days that ended by ``as_of - watermark_delay``."""
        self.begin_compaction(as_of, watermark_delay)()

    def begin_compaction(
        self, as_of: datetime, watermark_delay: timedelta = DEFAULT_WATERMARK_DELAY
    ) -> Callable[[], None]:
        """Stage a compaction of closed days with new rows, and return a function that commits it.

        Readers see the previous version until the commit. Rows appended in between are preserved.
        """
        closed_folders = self.table.folders_before(
            (as_of - watermark_delay).astimezone(UTC).date()
        )
        replaced_folders = sorted(
            set(closed_folders).intersection(self.table.uncompacted())
        )
        latest_revisions = self.table.clustered(
            get_latest_revisions(self.table.read(replaced_folders))
        )
        staged_folders = self.table.stage(latest_revisions, COMPACTED)

        def commit_compaction() -> None:
            self.table.commit(staged_folders, replaced_folders)
            self.table.purge()

        return commit_compaction

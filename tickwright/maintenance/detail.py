"""Upkeep of the detail table once it is split by trade date: compaction, backfill and expiry."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    isnotnull,
    lit,
)

from tickwright.functions.clock import DAY, HOUR, floor_time, utc_date
from tickwright.functions.trade import is_positive, notional, sum_where, trade_date
from tickwright.operators.duplicates import possible_copies
from tickwright.operators.joins import TimeSpans, lookup_join, get_time_range
from tickwright.operators.messages import with_ingest_metadata
from tickwright.operators.tape import find_missing_from_detail
from tickwright.schemas import (
    DETAIL_SCHEMA,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickwright.storage.location import Location
from tickwright.storage.versioned_table import (
    COMPACTED,
    VersionedTable,
    partition_of,
    tier_of,
)

# ``trade_ref`` is set only on rows that were backfilled from the tape.
PARTITIONED_DETAIL_SCHEMA = build_schema(DETAIL_SCHEMA, trade_ref=LONG)
HOURLY_TOTAL_SCHEMA = build_schema(
    symbol=STRING, hour_start=TIMESTAMP, trade_count=LONG, notional=DOUBLE
)
RETENTION = 3 * DAY


class DataLossError(RuntimeError):
    """A rewritten table lacks rows of the original, and was not published."""


def compute_hourly_totals(trades: DataFrame) -> DataFrame:
    """Row counts and the value of the sound trades, per symbol and UTC hour."""
    sound = is_positive("price") & is_positive("volume")
    return trades.groupBy(
        "symbol", floor_time("trade_timestamp", HOUR).alias("hour_start")
    ).agg(
        count("*").alias("trade_count"), sum_where(sound, notional()).alias("notional")
    )


class PartitionedDetailTable:
    """Single trades split by trade date in ``table``, and totals of expired ones in ``history``.

    A stream can append to it. The history notes which folders it has totalled, and every other
    step first drops those, so an expiry that stopped halfway is finished and never repeated.
    """

    schema = DETAIL_SCHEMA

    def __init__(self, location: Location):
        self.table = VersionedTable(
            location / "detail", PARTITIONED_DETAIL_SCHEMA, trade_date()
        )
        self.history = VersionedTable(
            location / "history", HOURLY_TOTAL_SCHEMA, utc_date("hour_start")
        )

    def read(self) -> DataFrame:
        """The trades that the history does not count."""
        folders = set(self.table.version().folders).difference(self._totalled())
        return self.table.read(sorted(folders))

    def append(self, trades: DataFrame, label: str | None = None) -> None:
        """Add rows as they are, repeats included. A retried batch is stored once."""
        if not (label and self.table.has_batch(label)):
            self._drop_totalled()
            self.table.commit(self.table.stage(_with_trade_ref(trades)), batch=label)

    def upkeep(self, today: date, keep: timedelta | None = RETENTION) -> None:
        """The nightly work: compact, expire unless ``keep`` is None, and free the old files."""
        self.compact()
        if keep is not None:
            self.expire(keep, today)
        self.table.purge()

    def compact(self, trades: DataFrame | None = None) -> None:
        """Leave the dates that have got new rows with one row per uuid, in few files.

        A compacted folder that holds most of its date stays, and the late rows are merged into one
        folder beside it. Given ``trades``, make those the whole table instead. Readers keep the old
        version unless every uuid is found in the files of the new one.
        """
        expired = [partition_of(folder) for folder in self._drop_totalled()]
        if trades is not None:
            if expired:
                trades = trades.filter(
                    ~trade_date().cast("string").isin(expired).eqNullSafe(True)
                )
            self._rewrite(trades, self.table.version().folders)
        elif grown := self.table.uncompacted():
            kept = self._main_folders(grown)
            replaced = sorted(set(grown).difference(kept))
            self._rewrite(self.table.read(replaced), replaced, kept)

    def compaction_report(self, before: DataFrame) -> DataFrame:
        """Per trade date, the rows before a compaction and what the table holds now."""
        rows_before = before.groupBy(trade_date()).agg(count("*").alias("rows_before"))
        time = col("trade_timestamp")
        stored = (
            self.read()
            .withColumn("file", input_file_name())
            .groupBy(trade_date(), "file", "symbol")
            .agg(
                count("*").alias("rows"),
                F.min(time).alias("first"),
                F.max(time).alias("last"),
            )
            .groupBy("trade_date")
            .agg(
                F.sum("rows").alias("rows_after"),
                count_distinct("symbol").alias("symbol_count"),
                F.min("first").alias("first_trade"),
                F.max("last").alias("last_trade"),
                count_distinct("file").alias("file_count"),
            )
        )
        return lookup_join(rows_before, stored, ["trade_date"], "left")

    def backfill(self, reports: DataFrame) -> None:
        """Add the tape's trades that were neither captured nor backfilled before."""

        def captured(spans: TimeSpans) -> DataFrame:
            return self.table.read(self.table.folders_of(spans.dates)).filter(
                "trade_ref IS NULL"
            )

        uncaptured = find_missing_from_detail(captured, reports)
        missing = uncaptured.join(self.backfilled(), "trade_ref", "anti")
        no_conditions = lit(None).cast(DETAIL_SCHEMA["trade_conditions"].dataType)
        self.append(
            with_ingest_metadata(missing).withColumn("trade_conditions", no_conditions)
        )

    def backfilled(self) -> DataFrame:
        """The rows that came from the tape. File statistics rule out the other row groups."""
        return self.read().filter(isnotnull("trade_ref"))

    def expire(self, keep: timedelta = RETENTION, today: date | None = None) -> None:
        """Replace the trade dates more than ``keep`` before a day by hourly totals.

        The day is by default that of the newest load. No kept row is rewritten.
        """
        self.total_expired(keep, today)
        self._drop_totalled()

    def total_expired(
        self, keep: timedelta = RETENTION, today: date | None = None
    ) -> None:
        """The first half of ``expire``: add the totals to the history."""
        self._drop_totalled()
        today = today or get_time_range(self.read(), "ingest_timestamp")[1].date()
        if expired := self.table.folders_before(today - keep):
            totals = self.history.stage(compute_hourly_totals(self.table.read(expired)))
            self.history.commit(totals, notes={"totalled": expired})

    def totals_by_tier(self) -> DataFrame:
        """Hourly totals of the 'history' and the 'detail' tier, which together cover every row."""
        history = self.history_totals().select(lit("history").alias("tier"), "*")
        return history.unionByName(
            compute_hourly_totals(self.read()).withColumn("tier", lit("detail"))
        )

    def history_totals(self) -> DataFrame:
        """One row per expired symbol and hour, with the totals of late rows added in."""
        return (
            self.history.read()
            .groupBy("symbol", "hour_start")
            .agg(
                F.sum("trade_count").alias("trade_count"),
                F.sum("notional").alias("notional"),
            )
        )

    def _totalled(self) -> list[str]:
        return self.history.version().notes.get("totalled", [])

    def _drop_totalled(self) -> set[str]:
        if pending := set(self._totalled()).intersection(self.table.version().folders):
            self.table.commit(dropped=pending)
        return pending

    def _main_folders(self, folders: Sequence[str]) -> list[str]:
        """The compacted folders that hold more than half of their date's bytes."""
        main = []
        for _, names in groupby(sorted(folders, key=partition_of), partition_of):
            sizes = {name: (self.table.location / name).size() for name in names}
            largest = max(sizes, key=sizes.get)
            if tier_of(largest) == COMPACTED and 2 * sizes[largest] > sum(
                sizes.values()
            ):
                main.append(largest)
        return main

    def _rewrite(
        self, trades: DataFrame, replaced: Sequence[str], kept: Sequence[str] = ()
    ) -> None:
        uuids = trades.select("uuid")
        kept_uuids = self.table.read(kept).select("uuid")
        with possible_copies(uuids.union(kept_uuids)) as split:
            single, doubtful = split(_with_trade_ref(trades))
            _, known = split(kept_uuids)
            fresh = doubtful.dropDuplicates(["uuid"]).join(known, "uuid", "anti")
            folders = self.table.stage(
                self.table.clustered(single.unionByName(fresh)), COMPACTED
            )
            found = self.table.read(folders).select("uuid").union(known)
            # Judged by their files' size, all uuids of a date might be sent to every executor.
            lost = uuids.distinct().join(found.hint("merge"), "uuid", "anti").count()
        if lost:
            raise DataLossError(f"{lost} uuids are missing from the compacted table")
        self.table.commit(added=folders, dropped=replaced)


def _with_trade_ref(trades: DataFrame) -> DataFrame:
    if "trade_ref" in trades.columns:
        return trades
    return trades.withColumn("trade_ref", lit(None).cast("long"))

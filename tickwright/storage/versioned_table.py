"""Versioned, copy-on-write Parquet tables.

A write creates new directories for the affected partitions and then commits a small manifest
listing the directories that make up the table. Nothing is overwritten, so a write that fails at
any point leaves the previous version readable. Only one process may write to a table at a time.
"""

import json
from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from threading import RLock
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tickwright.schemas import conform_to_schema
from tickwright.storage.batch_table import write_partitioned
from tickwright.storage.location import Location, generate_unique_name

NULL_PARTITION = "none"
VERSIONS_KEPT = 10
# Tier of directories written by compaction. New rows are written to tier 0.
COMPACTED = 1


class TableVersion(NamedTuple):
    """A committed table snapshot: its directories, applied loads and latest streaming batch.

    ``notes`` holds small metadata values that a writer commits atomically with the data.
    """

    number: int
    folders: list[str]
    loads: list[str]
    batch: str | None
    notes: dict[str, Any]

    @property
    def file_name(self) -> str:
        return f"{self.number:012d}.json"


def partition_of(folder: str) -> str:
    """Parse the partition value from a data directory's path."""
    return folder.rpartition("=")[2]


def tier_of(folder: str) -> int:
    """Return a data directory's compaction tier: the number of times its rows have been merged."""
    return int(folder.split("/")[1].partition("-")[2] or 0)


class VersionedTable:
    """A table where each change is committed atomically as a new version.

    ``partition_expr`` derives a date or number from each row. It must map rows with the same key
    to the same value, and its cardinality must be low enough to list all partitions.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partition_expr: Column | None = None,
    ):
        self.location = location
        self.schema = schema
        self._is_partitioned = partition_expr is not None
        partition_value = partition_expr if self._is_partitioned else lit(None)
        self._partition = coalesce(partition_value.cast("string"), lit(NULL_PARTITION))
        self._versions = location / "versions"
        self._written: set[str] = set()
        self._superseded: deque[set[str]] = deque()
        # A stream and a compaction may access the same table from different threads.
        self._lock = RLock()

    def version(self) -> TableVersion:
        """Return the latest committed version, or version 0 if the table does not exist yet."""
        with self._lock:
            if not (manifests := self._versions.names()):
                return TableVersion(0, [], [], None, {})
            return TableVersion(
                **{"notes": {}}
                | json.loads((self._versions / manifests[-1]).read_text())
            )

    def exists(self) -> bool:
        return self.version().number > 0

    def has_batch(self, label: str) -> bool:
        """Check whether this is the last committed batch, the only one a stream can retry."""
        return self.version().batch == label

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version, or the given committed or staged directories."""
        folders = self.version().folders if folders is None else folders
        paths = [(self.location / folder).path for folder in folders]
        df = self.location.spark.read.schema(self.schema).parquet(*paths)
        # An always-false filter lets the optimizer prune joins and unions with the empty relation.
        return df if paths else df.filter(lit(False))

    def folders_of(
        self, partitions: Iterable[str], staged: Sequence[str] = ()
    ) -> list[str]:
        """Return the committed and ``staged`` directories of the given partitions."""
        target_partitions = set(partitions)
        folders = [*self.version().folders, *staged]
        return [
            folder for folder in folders if partition_of(folder) in target_partitions
        ]

    def folders_for(self, rows: DataFrame) -> list[str]:
        """Return the directories of the partitions that ``rows`` belong to."""
        if not (self.version().folders and self._is_partitioned):
            return self.version().folders
        return self.folders_of(
            row[0] for row in rows.select(self._partition).distinct().collect()
        )

    def folders_before(self, cutoff: date) -> list[str]:
        """Return the directories dated before ``cutoff``. Spark prefixes years after 9999 with +."""
        dates = map(partition_of, self.version().folders)
        return self.folders_of(
            date_str
            for date_str in dates
            if date_str < cutoff.isoformat() and date_str[0] != "+"
        )

    def uncompacted(self) -> list[str]:
        """Return all directories of partitions that received rows since their last compaction."""
        folders = self.version().folders
        return self.folders_of(
            partition_of(folder) for folder in folders if tier_of(folder) < COMPACTED
        )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition to reduce the file count. Large partitions still span many tasks."""
        return (
            rows.withColumn("part", self._partition)
            .hint("rebalance", "part")
            .drop("part")
        )

    def stage(self, rows: DataFrame, tier: int = 0) -> list[str]:
        """Write rows to new directories, which are not visible to readers until committed."""
        output_dir = f"data/{generate_unique_name()}-{tier}"
        output_df = conform_to_schema(rows, self.schema).withColumn(
            "part", self._partition
        )
        write_partitioned(output_df, "part", self.location / output_dir)
        folders = [
            f"{output_dir}/{partition}"
            for partition in (self.location / output_dir).names()
        ]
        self._written.update(folders)
        return folders

    def commit(
        self,
        added: Iterable[str] = (),
        dropped: Iterable[str] = (),
        loads: Iterable[str] = (),
        batch: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically add and drop directories, and record the applied loads or batch.

        Commits made since the directories were staged are preserved, so a stream can keep appending.
        """
        with self._lock:
            base, dropped = self.version(), set(dropped)
            version = TableVersion(
                base.number + 1,
                [*(folder for folder in base.folders if folder not in dropped), *added],
                [*base.loads, *loads],
                batch or base.batch,
                {**base.notes, **(notes or {})},
            )
            self._versions.create_file(version.file_name, json.dumps(version._asdict()))
            self._written.add(f"versions/{version.file_name}")
            self._retire({f"versions/{base.file_name}", *dropped})

    def append(self, rows: DataFrame, loads: Iterable[str] = ()) -> None:
        """Append rows without rewriting existing data, and record their source loads."""
        self.commit(self.stage(rows), loads=loads)

    def replace(self, rows: DataFrame, batch: str | None = None, **notes: Any) -> None:
        """Replace the entire contents of the table with ``rows``."""
        self.commit(self.stage(rows), self.version().folders, batch=batch, notes=notes)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: str | None = None,
    ) -> None:
        """Rewrite the affected partitions with the result of ``merge_fn(existing_rows, rows)``.

        The table is created if it does not exist. A named load is applied at most once.
        """
        if load not in self.version().loads:
            affected_folders = self.folders_for(rows)
            self.commit(
                self.stage(merge_fn(self.read(affected_folders), rows)),
                affected_folders,
                [load] if load else [],
            )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert rows, matching on ``keys`` with null-safe equality.

        The input is evaluated only once, as required for the batches of a stateful stream.
        """
        added_folders = self.stage(rows)
        affected_folders = self.folders_of(map(partition_of, added_folders))
        existing_df = self.read(affected_folders)
        incoming_df = self.read(added_folders)
        join_condition = [existing_df[key].eqNullSafe(incoming_df[key]) for key in keys]
        rewritten_folders = (
            self.stage(existing_df.join(incoming_df, join_condition, "anti"))
            if affected_folders
            else []
        )
        self.commit(rewritten_folders + added_folders, affected_folders)

    def purge(self, versions_to_retain: int = 0) -> None:
        """Delete superseded files written by this instance. Their readers must have finished."""
        with self._lock:
            while len(self._superseded) > versions_to_retain:
                for name in self._superseded.popleft():
                    (self.location / name).remove()

    def unused_folders(self) -> list[str]:
        """List paths not referenced by the latest version, orphaned by past runs or failed writes.

        A writer never deletes another run's files; that is left to the storage retention policy.
        """
        data_dir = self.location / "data"
        referenced = set(self.version().folders)
        all_folders = (
            f"data/{name}/{part}"
            for name in data_dir.names()
            for part in (data_dir / name).names()
        )
        return [
            (self.location / folder).path
            for folder in all_folders
            if folder not in referenced
        ]

    def _retire(self, names: set[str]) -> None:
        self._superseded.append(names & self._written)
        self._written -= names
        self.purge(VERSIONS_KEPT)

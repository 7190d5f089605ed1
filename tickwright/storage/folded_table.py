"""Merge-on-read aggregate tables, where a small batch only appends a small file."""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from tickwright.storage.location import Location
from tickwright.storage.versioned_table import VersionedTable, partition_of, tier_of

FOLDERS_PER_TIER = 8


class MergeOnReadTable(VersionedTable):
    """A table that appends partial aggregates and merges them with ``fold`` at read time.

    ``fold`` must preserve the schema and give the same result whether or not some rows were
    already merged. Once a partition has ``FOLDERS_PER_TIER`` directories in a tier, they are
    compacted into one in the next tier. Each row is therefore rewritten a logarithmic number of
    times, and the directory count per partition stays low.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType,
        partition_expr: Column,
        fold: Callable[[DataFrame], DataFrame],
        sort_col: str,
    ):
        super().__init__(location, schema, partition_expr)
        self._fold, self._sorted_by = fold, sort_col

    def add(
        self, rows: DataFrame, batch: str | None = None, load: str | None = None
    ) -> None:
        """Append pre-aggregated rows. Idempotent per batch or named load."""
        if (batch and self.has_batch(batch)) or load in self.version().loads:
            return
        self.commit(self.stage(rows), loads=[load] if load else [], batch=batch)
        self.compact()

    def stage(self, rows: DataFrame, tier: int = 0) -> list[str]:
        """Stage rows as sorted files, so narrow range scans can skip most of a large directory."""
        return super().stage(rows.sortWithinPartitions(self._sorted_by), tier)

    def compact(self) -> None:
        """Compact every full tier into the next."""
        tier = 0
        while folders_to_compact := self._full_folders(tier):
            tier += 1
            self.commit(
                self.stage(
                    self.clustered(self._fold(self.read(folders_to_compact))), tier
                ),
                folders_to_compact,
            )

    def current(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Return the merged rows of the whole table, or of the given partition directories."""
        folders = self.version().folders if folders is None else folders
        is_single_write = len({folder.rpartition("/")[0] for folder in folders}) <= 1
        return self.read(folders) if is_single_write else self._fold(self.read(folders))

    def _full_folders(self, tier: int) -> list[str]:
        folders_by_partition = defaultdict(list)
        for folder in self.version().folders:
            if tier_of(folder) == tier:
                folders_by_partition[partition_of(folder)].append(folder)
        full_groups = (
            folders
            for folders in folders_by_partition.values()
            if len(folders) >= FOLDERS_PER_TIER
        )
        return [folder for folders in full_groups for folder in folders]

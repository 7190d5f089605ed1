"""Replay stored rows into a stream one batch at a time to simulate their original arrival."""

from pyspark.sql import Column, DataFrame

from tickwright.sources.tables import stream_parquet
from tickwright.storage.batch_table import write_partitioned
from tickwright.storage.location import Location


class BatchReplayer:
    """Partitions rows into numbered batches in one pass and releases them into ``inbox``.

    Each batch is a directory that can hold multiple files, so it can be read in parallel. It is
    released with a single rename, so a stream sees all of it in one micro-batch.
    """

    def __init__(self, rows: DataFrame, batch_number: Column, location: Location):
        self.inbox = location / "inbox"
        self._waiting = location / "waiting"
        self._schema = rows.schema
        self.inbox.make_folder()
        batched_df = rows.withColumn("instalment", batch_number.cast("long"))
        write_partitioned(batched_df, "instalment", self._waiting)

    def stream(self) -> DataFrame:
        """Stream the released rows. Each micro-batch reads all rows released since the last one."""
        return stream_parquet(self.inbox, self._schema, {"recursiveFileLookup": "true"})

    def waiting(self) -> list[int]:
        """Return the numbers of the non-empty batches not yet released, in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self._waiting.names())

    def release(self, batch_number: int) -> None:
        """Move a batch into ``inbox``. This is a no-op for an empty batch."""
        batch_dir = self._waiting / f"instalment={batch_number}"
        if batch_dir.exists():
            batch_dir.move_to(self.inbox / f"instalment-{batch_number}")

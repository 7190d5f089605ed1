"""Runs table maintenance from within the streaming query, so the table has a single writer."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame

from tickwright.storage.batch_table import Sink


class NightlyMaintenanceTable:
    """A sink that calls ``run_maintenance(now)`` after the first batch of each run and UTC day."""

    def __init__(self, table: Sink, run_maintenance: Callable[[datetime], None]):
        self.schema = table.schema
        self._table = table
        self._upkeep = run_maintenance
        self._done_on: date | None = None

    def append(self, df: DataFrame, label: str) -> None:
        self._table.append(df, label)
        if (now := datetime.now(UTC)).date() != self._done_on:
            self._upkeep(now)
            self._done_on = now.date()

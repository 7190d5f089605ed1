"""The current state of tape trades after corrections and cancellations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod

from tickwright.functions.clock import floor_div
from tickwright.operators.tape import current_reports, filter_active_reports
from tickwright.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, build_schema
from tickwright.storage.folded_table import MergeOnReadTable
from tickwright.storage.location import Location

TRADE_REPORT_SCHEMA = build_schema(
    trade_ref=LONG,
    report_id=LONG,
    revision=INT,
    report_kind=STRING,
    symbol=STRING,
    executed_at=TIMESTAMP,
    price=DOUBLE,
    quantity=DOUBLE,
)

# A correction may change a trade's time, so the table is partitioned by ``trade_ref`` range. With
# increasing ids a load touches few partitions; ``NUM_PARTITIONS`` caps the count for any ids.
TRADES_PER_RANGE = 100_000_000
NUM_PARTITIONS = 1024


class TapeTradeTable:
    """One current row per ``trade_ref``. A load writes only the rows that it changes.

    A cancellation is retained as a tombstone, hidden from readers, so that a late-arriving older
    revision cannot restore the trade.
    """

    def __init__(self, location: Location):
        partition = pmod(
            floor_div(col("trade_ref"), TRADES_PER_RANGE), lit(NUM_PARTITIONS)
        )
        self.table = MergeOnReadTable(
            location, TRADE_REPORT_SCHEMA, partition, current_reports, "trade_ref"
        )

    def merge(self, reports: DataFrame, load_id: str) -> None:
        """Apply a load of new, corrected and cancelled reports, unless it is already applied."""
        self.table.add(
            current_reports(reports.select(*TRADE_REPORT_SCHEMA.names)), load=load_id
        )

    def read(self) -> DataFrame:
        return filter_active_reports(self.table.current()).drop("report_kind")

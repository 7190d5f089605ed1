"""Recovers trades from quarantined frames by reprocessing them with more lenient rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from tickwright.operators.messages import with_ingest_metadata
from tickwright.operators.salvage import salvage_trades
from tickwright.schemas import DETAIL_SCHEMA, INT, LONG, STRING, build_schema
from tickwright.storage.batch_table import BatchTable, Sink
from tickwright.storage.location import Location

RECOVERY_OUTCOME_SCHEMA = build_schema(
    DETAIL_SCHEMA, message_id=LONG, element_position=INT, reason=STRING, lost=STRING
)


class FrameRecovery:
    """Appends recovered trades to ``detail`` and records every attempted frame in a ledger.

    Each run persists its outcomes, including ingest metadata, before writing to the sink under the
    same batch label. Each frame is thus attempted once, and the next run completes an interrupted one.
    """

    def __init__(self, location: Location, detail: Sink):
        self._ledger = BatchTable(location / "ledger", RECOVERY_OUTCOME_SCHEMA)
        self._detail = detail
        self._delivered = location / "delivered"

    def run(self, quarantine: DataFrame) -> None:
        """Reprocess the frames (``message_id``, ``payload``) that no earlier run has attempted."""
        attempted_ids = self._ledger.read().select("message_id").distinct()
        pending_frames = quarantine.join(attempted_ids, "message_id", "anti")
        label = f"recovery-{len(self._ledger.labels()):010d}"
        self._ledger.append(with_ingest_metadata(salvage_trades(pending_frames)), label)
        for label in sorted(
            set(self._ledger.labels()).difference(self._delivered.names())
        ):
            recovered = self._ledger.read(label).filter(isnull("reason"))
            self._detail.append(recovered.select(*DETAIL_SCHEMA.names), label)
            self._delivered.create_file(label, "")

    def origins(self) -> DataFrame:
        """Return the source ``message_id`` and ``element_position`` of each recovered ``uuid``."""
        recovered = self._ledger.read().filter(isnull("reason"))
        return recovered.select("uuid", "message_id", "element_position")

    def losses(self) -> DataFrame:
        """Return unrecoverable frames and elements, with a ``reason`` and their text in ``lost``."""
        failed = self._ledger.read().filter(isnotnull("reason"))
        return failed.select("message_id", "element_position", "reason", "lost")

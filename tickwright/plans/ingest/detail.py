"""Jobs that load the detail table from the topic, landed frame files and archives."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickwright.maintenance.recovery import FrameRecovery
from tickwright.operators.frames import parse_frames
from tickwright.plans.inputs import (
    read_for_parsing,
    replay_in_halves,
    stream_for_parsing,
)
from tickwright.schemas import DETAIL_SCHEMA, TRADE_SCHEMA
from tickwright.sources import archive
from tickwright.sources.frame_files import write_frames, read_frames
from tickwright.sources.topic import FolderTopic
from tickwright.storage.batch_table import BatchTable, Sink
from tickwright.storage.location import create_workspace
from tickwright.storage.warehouse import Warehouse
from tickwright.streaming.detail import (
    DEAD_LETTER_SCHEMA,
    REJECTED_LINE_SCHEMA,
    FrameLoader,
    start_detail_stream,
)
from tickwright.streaming.producer import REJECTED_FRAME_SCHEMA
from tickwright.streaming.runner import AVAILABLE_NOW_TRIGGER, drain

INJECTED_FAILURE_MESSAGE = "recovery drill: stopping between a write and its commit"


@dataclass(frozen=True)
class CrashAfterWrite:
    """Sink that writes a batch and then fails before the stream can commit it."""

    table: Sink

    @property
    def schema(self) -> StructType:
        return self.table.schema

    def append(self, df: DataFrame, label: str) -> None:
        self.table.append(df, label)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)


def trade_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the detail table and return the table.

    Returns one row per trade in each decodable record, unmodified, with a new uuid and its batch
    timestamp. Records that cannot be decoded go to a dead-letter table.
    """
    workspace = create_workspace(spark, "detail")
    detail = BatchTable(workspace / "detail", DETAIL_SCHEMA)
    stream = start_detail_stream(
        stream_for_parsing(spark, data_dir, "topic_records"),
        detail,
        BatchTable(workspace / "dead_letters", DEAD_LETTER_SCHEMA),
        workspace / "checkpoint",
        trigger=AVAILABLE_NOW_TRIGGER,
    )
    drain(stream)
    return detail.read()


def trade_detail_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise crash recovery by injecting a failure into the detail job and restarting it.

    The first run reads half of the topic and fails between writing a batch and committing it.
    The returned table must match that of an uninterrupted run.
    """
    workspace = create_workspace(spark, "detail-drill")
    warehouse = Warehouse.in_workspace(workspace)
    dead_letters = BatchTable(workspace / "dead_letters", DEAD_LETTER_SCHEMA)
    checkpoint = workspace / "checkpoint"
    replay = replay_in_halves(spark, data_dir, workspace / "topic")

    def run_stream(detail: Sink) -> None:
        records = FolderTopic(replay.inbox).stream(checkpoint)
        drain(
            start_detail_stream(
                records, detail, dead_letters, checkpoint, trigger=AVAILABLE_NOW_TRIGGER
            )
        )

    replay.release(0)
    warehouse.setup(["detail"], [DETAIL_SCHEMA])
    try:
        run_stream(CrashAfterWrite(warehouse.table("detail")))
    except StreamingQueryException as error:
        if INJECTED_FAILURE_MESSAGE not in str(error):
            raise

    replay.release(1)
    warehouse.setup(["detail"], [DETAIL_SCHEMA])
    run_stream(warehouse.table("detail"))
    return warehouse.read("detail")


def json_files_to_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load frames from JSON Lines files, for use when no topic is available.

    The frames are landed as files first. Returns one row per trade in each accepted frame; the raw
    text of rejected frames is quarantined with a reason.
    """
    workspace = create_workspace(spark, "frame-files")
    write_frames(
        read_for_parsing(spark, data_dir, "feed_messages"), workspace / "landed"
    )
    detail = BatchTable(workspace / "detail", DETAIL_SCHEMA)
    loader = FrameLoader(
        detail, BatchTable(workspace / "quarantine", REJECTED_LINE_SCHEMA)
    )
    loader.load(read_frames(workspace / "landed"), "landed")
    return detail.read().select(*TRADE_SCHEMA.names)


def rejected_frame_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trades from frames that failed strict validation.

    Tolerates quoted numbers, fractional timestamps, a trade not wrapped in an array and a missing
    type. Returns one row per trade added to the detail table, with its source frame and position in
    that frame. Unrecoverable data is stored with a reason.
    """
    workspace = create_workspace(spark, "recovery")
    frames = parse_frames(read_for_parsing(spark, data_dir, "feed_messages"))
    quarantine = BatchTable(workspace / "quarantine", REJECTED_FRAME_SCHEMA)
    quarantine.append(
        frames.dropna(subset="rejection").select(*REJECTED_FRAME_SCHEMA.names), "feed"
    )
    detail = BatchTable(workspace / "detail", DETAIL_SCHEMA)
    recovery = FrameRecovery(workspace / "recovery", detail)
    recovery.run(quarantine.read())
    recovered = recovery.origins().join(detail.read(), "uuid")
    return recovered.select("message_id", "element_position", *TRADE_SCHEMA.names)


def archive_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical CSV data from a third source into the detail schema.

    Returns one row per valid line, with its ``line_id``. Headers and empty lines are skipped;
    invalid lines are quarantined with their file name and rejection reason.
    """
    workspace = create_workspace(spark, "archive")
    archive.write_lines(
        read_for_parsing(spark, data_dir, "archive_lines"), workspace / "landed"
    )
    trades, _ = archive.load_lines(
        archive.read_lines(workspace / "landed"), workspace / "loaded"
    )
    return trades

"""Detail job: writes one row per trade, with ingest metadata, from topic records or raw frames."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from tickwright.operators.frames import parse_frames
from tickwright.operators.messages import (
    ALL_TRADES,
    TradeFilter,
    decode_records,
    explode_trades,
    with_ingest_metadata,
)
from tickwright.schemas import BINARY, LONG, STRING, Envelope, build_schema
from tickwright.session import cached
from tickwright.storage.batch_table import Sink
from tickwright.storage.location import Location
from tickwright.streaming.runner import ZERO_INTERVAL_TRIGGER, Trigger, start_stream

DEAD_LETTER_SCHEMA = build_schema(partition_id=LONG, record_offset=LONG, payload=BINARY)
REJECTED_LINE_SCHEMA = build_schema(file_name=STRING, payload=STRING, rejection=STRING)


def start_detail_stream(
    records: DataFrame,
    detail: Sink,
    dead_letter_sink: Sink | None,
    checkpoint: Location,
    *,
    envelope: Envelope | None = None,
    kept: TradeFilter = ALL_TRADES,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Decode records and append the trades matching ``kept`` (all by default) to ``detail``.

    Undecodable records are routed to ``dead_letter_sink``. Without one, the job runs in strict
    mode: an undecodable record fails the whole batch and none of it is written.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        decoded_df = decode_records(batch_df, envelope, strict=dead_letter_sink is None)
        if dead_letter_sink is None:
            detail.append(with_ingest_metadata(kept.trades(decoded_df)), label)
            return
        dead_letter = when(isnull("message"), struct(*DEAD_LETTER_SCHEMA.names))
        with cached(
            decoded_df.select("message", dead_letter.alias("letter"))
        ) as cached_df:
            detail.append(with_ingest_metadata(kept.trades(cached_df)), label)
            dead_letter_sink.append(
                cached_df.filter(isnotnull("letter")).select("letter.*"), label
            )

    return start_stream(
        records.select(*DEAD_LETTER_SCHEMA.names), write_batch, checkpoint, trigger
    )


@dataclass(frozen=True)
class FrameLoader:
    """Loads landed JSON frames directly into the detail table, bypassing the topic."""

    detail: Sink
    quarantine: Sink
    envelope: Envelope | None = None

    def load(self, frames: DataFrame, label: str) -> None:
        """Write the trades from one batch of frames, and quarantine the rejected payloads."""
        rejected_line = when(
            isnotnull("rejection"), struct(*REJECTED_LINE_SCHEMA.names)
        )
        parsed_df = parse_frames(frames, self.envelope).select(
            "message", rejected_line.alias("line")
        )
        with cached(parsed_df) as cached_df:
            self.detail.append(with_ingest_metadata(explode_trades(cached_df)), label)
            self.quarantine.append(
                cached_df.filter(isnotnull("line")).select("line.*"), label
            )

    def start(
        self,
        frames: DataFrame,
        checkpoint: Location,
        trigger: Trigger = ZERO_INTERVAL_TRIGGER,
    ) -> StreamingQuery:
        """Start a streaming query that loads each micro-batch of frames."""
        return start_stream(frames, self.load, checkpoint, trigger)

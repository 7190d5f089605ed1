"""Producer job: encodes the feed's JSON frames as binary records and publishes them to the topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from tickwright.operators.frames import parse_frames
from tickwright.operators.messages import encode_messages
from tickwright.operators.subscriptions import (
    filter_subscribed_messages,
    malformed_lists,
    group_subscriptions_by_connection,
    validate_tickers,
)
from tickwright.schemas import LONG, STRING, Envelope, build_schema
from tickwright.session import cached
from tickwright.sources.topic import Topic
from tickwright.storage.batch_table import (
    Sink,
    materialize_with_size_stats,
    write_and_read_back,
    write_with_quarantine,
)
from tickwright.storage.location import Location
from tickwright.streaming.runner import ZERO_INTERVAL_TRIGGER, Trigger, start_stream

REJECTED_FRAME_SCHEMA = build_schema(
    message_id=LONG, connection_id=LONG, payload=STRING, rejection=STRING
)
HEADER_COLUMNS = ("message_id", "connection_id")


@dataclass(frozen=True)
class TickerCheck:
    """Persisted results of validating the ticker lists at producer startup."""

    malformed_lists: DataFrame
    requests: DataFrame
    refused: DataFrame

    @classmethod
    def run(
        cls, ticker_lists: DataFrame, lookups: DataFrame, report_dir: Location
    ) -> "TickerCheck":
        """Validate tickers against the symbol lookups, and write the results to a new directory."""
        malformed_df = write_and_read_back(
            malformed_lists(ticker_lists), report_dir / "malformed_lists"
        )
        validated_df = validate_tickers(ticker_lists, lookups)
        return cls(
            malformed_df,
            *write_with_quarantine(
                validated_df, col("subscribed"), report_dir / "tickers"
            ),
        )

    @property
    def subscriptions(self) -> DataFrame:
        """Subscribed tickers per connection, in the format expected by ``start_producer``."""
        return materialize_with_size_stats(
            group_subscriptions_by_connection(self.requests)
        )


def start_producer(
    frames: DataFrame,
    topic: Topic,
    rejected_sink: Sink,
    checkpoint: Location,
    *,
    subscriptions: DataFrame | None = None,
    envelope: Envelope | None = None,
    trigger: Trigger = ZERO_INTERVAL_TRIGGER,
) -> StreamingQuery:
    """Publish one record per valid frame, using any ``HEADER_COLUMNS`` present as its headers.

    Rejected frames are written to ``rejected_sink`` with a reason and do not fail the stream. If
    ``subscriptions`` is given, only trades that the frame's connection subscribed to are published.
    """
    headers = {name: col(name) for name in HEADER_COLUMNS if name in frames.columns}

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with cached(parse_frames(batch_df, envelope)) as parsed_df:
            messages_df = parsed_df.filter(isnull("rejection"))
            if subscriptions is not None:
                messages_df = filter_subscribed_messages(messages_df, subscriptions)
            topic.send(encode_messages(messages_df, headers, envelope), label)
            rejected_df = parsed_df.filter(isnotnull("rejection"))
            rejected_sink.append(rejected_df.select(*rejected_sink.schema.names), label)

    return start_stream(frames, write_batch, checkpoint, trigger)

"""Jobs that write to and inspect the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tickwright.app import run_producer
from tickwright.config import AppConfig, FeedConfig, SourceConfig
from tickwright.functions.clock import HOUR
from tickwright.operators.joins import get_time_range
from tickwright.operators.messages import (
    decode_records,
    with_decode_status,
    encode_messages,
    pack_trades,
)
from tickwright.operators.topic_health import build_consumption_report
from tickwright.plans.inputs import read_for_parsing, stream_for_parsing
from tickwright.sources.offsets import TopicConsumer
from tickwright.sources.tables import (
    read_table,
    repartition_for_parsing,
    get_table_location,
)
from tickwright.sources.topic import FolderTopic
from tickwright.storage.batch_table import (
    BatchTable,
    write_and_read_back,
    write_with_quarantine,
)
from tickwright.storage.location import create_workspace
from tickwright.streaming.producer import REJECTED_FRAME_SCHEMA, start_producer
from tickwright.streaming.runner import AVAILABLE_NOW_TRIGGER, drain


def feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the stored frames and return the published records.

    Returns one row per accepted frame, with its hex-encoded payload. Keep-alives, errors and
    malformed frames are stored with a rejection reason instead.
    """
    workspace = create_workspace(spark, "producer")
    topic = FolderTopic(workspace / "topic")
    rejected = BatchTable(workspace / "rejected_frames", REJECTED_FRAME_SCHEMA)
    frames = stream_for_parsing(spark, data_dir, "feed_messages")
    drain(
        start_producer(
            frames,
            topic,
            rejected,
            workspace / "checkpoint",
            trigger=AVAILABLE_NOW_TRIGGER,
        )
    )
    return topic.read().select(
        col("headers.message_id").cast("long").alias("message_id"),
        F.hex("payload").alias("payload_hex"),
    )


def producer_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer application for all connections, each with its own ticker list.

    Only subscribed trades are published. Returns one row per connection: whether it started (its
    list was well-formed), its distinct subscribed and refused ticker counts, and its published
    record and trade counts.
    """
    workspace = create_workspace(spark, "producer-app")
    topic = FolderTopic(workspace / "topic")
    feed = FeedConfig(
        path=get_table_location(spark, data_dir, "feed_messages").path,
        rejected_path=(workspace / "rejected_frames").path,
        format="table",
        ticker_lists_path=get_table_location(spark, data_dir, "ticker_lists").path,
        lookups_path=get_table_location(spark, data_dir, "symbol_lookups").path,
        reports_path=(workspace / "reports").path,
    )
    source = SourceConfig(path=topic.location.path)
    checkpoints = (workspace / "checkpoints").path
    config = AppConfig(source, checkpoint_root=checkpoints, feed=feed, drain=True)
    check = run_producer(spark, config)

    ticker_counts = (
        check.requests.unionByName(check.refused)
        .groupBy("connection_id")
        .agg(
            count_distinct(when(col("subscribed"), col("ticker"))).alias(
                "subscribed_tickers"
            ),
            count_distinct(when(~col("subscribed"), col("ticker"))).alias(
                "refused_tickers"
            ),
        )
    )
    connection_id = col("headers.connection_id").cast("long").alias("connection_id")
    published_counts = (
        decode_records(topic.read())
        .groupBy(connection_id)
        .agg(
            count("*").alias("record_count"),
            F.sum(array_size("message.data")).alias("trade_count"),
        )
    )
    connections = read_table(spark, data_dir, "ticker_lists").select("connection_id")
    not_started = check.malformed_lists.select(
        "connection_id", lit(False).alias("started")
    )
    for stats in (not_started, ticker_counts, published_counts):
        connections = connections.join(stats, "connection_id", "left")
    return connections.fillna(True).fillna(0)


def detail_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the detail table to a topic, to recover from data loss or to feed a test system.

    Each stored batch is packed into messages of up to 100 trades, in trade order and deduplicated
    by uuid. Returns one row per message, with its hex-encoded payload.
    """
    topic = FolderTopic(create_workspace(spark, "replay") / "topic")
    headers = {
        "ingest_micros": unix_micros("ingest_timestamp"),
        "message_no": col("message_no"),
        "trade_count": array_size("message.data"),
    }
    messages = pack_trades(read_table(spark, data_dir, "trades"))
    topic.send(encode_messages(messages, headers), "replay")
    return topic.read().select(
        timestamp_micros(col("headers.ingest_micros").cast("long")).alias(
            "ingest_timestamp"
        ),
        col("headers.message_no").cast("int").alias("message_no"),
        col("headers.trade_count").cast("int").alias("trade_count"),
        F.hex("payload").alias("payload_hex"),
    )


def topic_decode_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each record's decode status to find those that would fail a strict consumer.

    Returns one row per record: 'ok', 'empty', 'no_data' or 'undecodable', with its size and trade
    counts. Undecodable records are quarantined with their payload.
    """
    statuses = with_decode_status(
        decode_records(read_for_parsing(spark, data_dir, "topic_records"))
    )
    decodable, dead_letters = write_with_quarantine(
        statuses,
        col("status") != "undecodable",
        create_workspace(spark, "decode-status"),
    )
    return decodable.unionByName(dead_letters).drop("payload")


def topic_start_from_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume only the topic's last hour, like a new consumer that does not need history.

    Returns one row per partition: the starting offset, the next offset to read, and the number of
    records read and skipped. The final offsets are committed.
    """
    workspace = create_workspace(spark, "consumer")
    records = read_table(spark, data_dir, "topic_records")
    _, latest_time = get_time_range(records, "appended_at")

    def write_report(consumed: DataFrame, positions: DataFrame) -> DataFrame:
        consumed = repartition_for_parsing(consumed)
        return write_and_read_back(
            build_consumption_report(records, consumed, positions), workspace / "report"
        )

    return TopicConsumer(workspace / "offsets", start=latest_time - HOUR).consume(
        records, write_report
    )

"""Long-running applications: producer (frames to topic) and ingest (topic to output tables)."""

import logging
from contextlib import ExitStack
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickwright.config import (
    AppConfig,
    ConfigError,
    FeedConfig,
    OutputConfig,
    SourceConfig,
)
from tickwright.functions.clock import DAY, SECOND
from tickwright.maintenance.detail import PartitionedDetailTable
from tickwright.maintenance.nightly import NightlyMaintenanceTable
from tickwright.maintenance.summaries import SummaryLogTable
from tickwright.operators.messages import decode_records, with_ingest_metadata
from tickwright.operators.summary import summarize
from tickwright.schemas import (
    DETAIL_SCHEMA,
    SUMMARY_SCHEMA,
    TRADE_SCHEMA,
    VARIANT_DETAIL_SCHEMA,
    check_schema,
)
from tickwright.sources.frame_files import read_frames
from tickwright.sources.tables import (
    get_batch_options,
    repartition_for_parsing,
    stream_parquet,
)
from tickwright.sources.topic import FolderTopic, KafkaTopic, Topic
from tickwright.storage.batch_table import BatchTable, ConnectorTable, ConsoleSink, Sink
from tickwright.storage.location import Location, generate_unique_name
from tickwright.storage.warehouse import CatalogTable, Warehouse
from tickwright.streaming.detail import (
    DEAD_LETTER_SCHEMA,
    REJECTED_LINE_SCHEMA,
    start_detail_stream,
)
from tickwright.streaming.producer import (
    REJECTED_FRAME_SCHEMA,
    TickerCheck,
    start_producer,
)
from tickwright.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    await_streams,
    processing_time_trigger,
    start_stream,
)
from tickwright.streaming.summary import (
    FUTURE_TRADE_SCHEMA,
    DEFAULT_WATERMARK_DELAY,
    RECORD_METADATA_SCHEMA,
    split_future_trades,
    start_summary_stream,
)

SESSION_CHECKPOINTS = "spark.sql.streaming.checkpointLocation"

log = logging.getLogger(__name__)


def open_topic(spark: SparkSession, source: SourceConfig) -> Topic:
    """Return a folder-backed topic if a path is configured, otherwise a Kafka topic."""
    if source.path:
        return FolderTopic(Location(spark, source.path), source.start, source.options)
    return KafkaTopic(spark, source.servers, source.topic, source.start, source.options)


def open_tables(spark: SparkSession, config: AppConfig) -> list[Sink]:
    """Return the detail and summary sinks, creating missing tables as configured."""
    output = config.output
    names = [output.detail_table, output.summary_table]
    schemas = [
        VARIANT_DETAIL_SCHEMA if output.variant_conditions else DETAIL_SCHEMA,
        SUMMARY_SCHEMA,
    ]
    if output.format == "console":
        return [ConsoleSink(name, schema) for name, schema in zip(names, schemas)]
    if output.format == "parquet":
        warehouse = Warehouse(spark, output.database, output.path)
        warehouse.setup(names, schemas, output.replace)
        return [warehouse.table(name, output.options) for name in names]
    if output.format == "dated":
        detail = PartitionedDetailTable(
            Location(spark, output.path) / output.detail_table
        )
        summary = SummaryLogTable(Location(spark, output.path) / output.summary_table)
        retention = None if output.keep_days is None else output.keep_days * DAY
        watermark_delay = config.lateness or DEFAULT_WATERMARK_DELAY
        return [
            NightlyMaintenanceTable(
                detail, lambda now: detail.upkeep(now.date(), retention)
            ),
            NightlyMaintenanceTable(
                summary, lambda now: summary.compact(now, watermark_delay)
            ),
        ]
    tables = [
        ConnectorTable(
            output.format, schema, {**output.options, output.table_option: name}
        )
        for name, schema in zip(names, schemas)
    ]
    if output.create_tables:
        for table in tables:
            table.setup(spark)
    return tables


def open_quarantine(
    spark: SparkSession, output: OutputConfig, path: str | None, schema: StructType
) -> Sink | None:
    """Return the sink for quarantined rows, or None if no path is configured."""
    if not path:
        return None
    if output.format == "console":
        return ConsoleSink(path, schema)
    return BatchTable(Location(spark, path), schema)


def checkpoint_root(spark: SparkSession, config: AppConfig) -> Location:
    """Return the root directory for streaming query checkpoints."""
    path = config.checkpoint_root or spark.conf.get(SESSION_CHECKPOINTS, None)
    if not path:
        raise ConfigError(
            f"set checkpoint_root, or {SESSION_CHECKPOINTS} in the session"
        )
    return Location(spark, path)


def run_producer(
    spark: SparkSession, config: AppConfig, stop: Event | None = None
) -> TickerCheck | None:
    """Publish landed frames to the topic until stopped or, with ``drain``, until all are sent.

    Any configured tickers are revalidated on every start, and the validation result is returned.
    """
    if (feed := config.feed) is None:
        raise ConfigError("the producer needs a [feed] section")
    ticker_check = _check_tickers(spark, feed) if feed.has_tickers else None
    source = Location(spark, feed.path)
    if feed.format == "lines":
        frames_df = read_frames(source, streaming=True)
        rejected_schema = REJECTED_LINE_SCHEMA
        frames_df = frames_df.withColumn(
            "connection_id", lit(feed.connection_id).cast("long")
        )
    else:
        schema = spark.read.parquet(feed.path).schema
        rejected_schema = REJECTED_FRAME_SCHEMA
        frames_df = repartition_for_parsing(
            stream_parquet(source, schema, get_batch_options(spark))
        )
    query = start_producer(
        frames_df,
        open_topic(spark, config.source),
        BatchTable(Location(spark, feed.rejected_path), rejected_schema),
        checkpoint_root(spark, config) / "producer",
        subscriptions=ticker_check.subscriptions if ticker_check else None,
        envelope=config.source.envelope,
        trigger=AVAILABLE_NOW_TRIGGER if config.drain else ZERO_INTERVAL_TRIGGER,
    )
    await_streams([query], stop=stop)
    return ticker_check


def _check_tickers(spark: SparkSession, feed: FeedConfig) -> TickerCheck:
    if feed.ticker_lists_path:
        ticker_lists_df = spark.read.parquet(feed.ticker_lists_path)
    else:
        ticker_lists_df = spark.range(1).select(
            lit(feed.connection_id).cast("long").alias("connection_id"),
            current_timestamp().alias("opened_at"),
            lit(feed.tickers).alias("tickers"),
        )
    reports_dir = Location(spark, feed.reports_path) / f"start-{generate_unique_name()}"
    log.info(
        "subscribe requests, refused tickers and malformed lists go to %s",
        reports_dir.path,
    )
    return TickerCheck.run(
        ticker_lists_df, spark.read.parquet(feed.lookups_path), reports_dir
    )


def run_app(spark: SparkSession, config: AppConfig, stop: Event | None = None) -> None:
    """Stream trades from the topic into the detail and summary tables.

    Runs until a query terminates or fails or, with ``drain``, until both tables have caught up.
    Each table has its own query and checkpoint, so a slow sink does not block the other.
    Without a dead-letter path, an undecodable record fails the query.
    """
    output = config.output
    envelope = config.source.envelope
    root = checkpoint_root(spark, config)
    topic = open_topic(spark, config.source)
    if output.format == "console":
        # Use separate checkpoints so a preview cannot commit offsets for data the tables never got.
        root = root / f"preview-{generate_unique_name()}"
    detail_sink, summary_sink = open_tables(spark, config)
    dead_letter_sink = open_quarantine(
        spark, output, output.dead_letter_path, DEAD_LETTER_SCHEMA
    )
    future_trades_sink = open_quarantine(
        spark, output, output.future_trades_path, FUTURE_TRADE_SCHEMA
    )

    records_df = topic.stream(root, at_once=config.lateness is not None)
    trades_df, future_df = _split_summary_trades(
        decode_records(records_df, envelope, not dead_letter_sink), config
    )
    for df, sink in ((trades_df, detail_sink), (summarize(trades_df), summary_sink)):
        check_schema(with_ingest_metadata(df).schema, sink.schema)
        log.info("writing %s", sink.schema.simpleString())

    immediate_trigger = AVAILABLE_NOW_TRIGGER if config.drain else ZERO_INTERVAL_TRIGGER
    summary_trigger = (
        AVAILABLE_NOW_TRIGGER
        if config.drain
        else processing_time_trigger(config.summary_interval_seconds * SECOND)
    )
    queries: list[StreamingQuery] = []
    with ExitStack() as exit_stack:

        def register_query(query: StreamingQuery) -> None:
            queries.append(query)
            exit_stack.callback(query.stop)

        checkpoint = _checkpoint_location(root, "detail", detail_sink)
        options = {
            "envelope": envelope,
            "kept": config.filter,
            "trigger": immediate_trigger,
        }
        register_query(
            start_detail_stream(
                topic.stream(root), detail_sink, dead_letter_sink, checkpoint, **options
            )
        )
        checkpoint = _checkpoint_location(root, "summary", summary_sink)
        options = {"lateness": config.lateness, "trigger": summary_trigger}
        register_query(
            start_summary_stream(trades_df, summary_sink, checkpoint, **options)
        )
        if future_trades_sink:
            register_query(
                start_stream(
                    future_df,
                    future_trades_sink.append,
                    root / "future-trades",
                    immediate_trigger,
                )
            )
        await_streams(queries, until_all_end=config.drain, stop=stop)


def _split_summary_trades(
    messages_df: DataFrame, config: AppConfig
) -> tuple[DataFrame, DataFrame | None]:
    """Return trades to summarize and future-dated trades to quarantine (None if not configured)."""
    trades_df = config.filter.trades(messages_df, *RECORD_METADATA_SCHEMA.names)
    if not config.summarize_untimed:
        trades_df = trades_df.dropna(subset=["trade_timestamp"])
    if config.output.future_trades_path:
        return split_future_trades(trades_df, config.allowed_lead_seconds * SECOND)
    return trades_df.select(*TRADE_SCHEMA.names), None


def _checkpoint_location(root: Location, stream_name: str, table: Sink) -> Location:
    """Return a stream's checkpoint location.

    A replaced table gets a new checkpoint, so it is reloaded from the start.
    """
    is_replaced = isinstance(table, CatalogTable) and table.generation > 1
    return root / (
        f"{stream_name}-generation-{table.generation}" if is_replaced else stream_name
    )

"""Jobs that set up the warehouse and load its detail and summary tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickwright.app import run_app
from tickwright.config import AppConfig, OutputConfig, SourceConfig
from tickwright.operators.joins import lookup_join
from tickwright.operators.profiles import count_condition_usage
from tickwright.operators.subscriptions import (
    group_subscriptions_by_connection,
    validate_tickers,
)
from tickwright.operators.summary import SUMMARY_KEY, get_latest_revisions
from tickwright.plans.inputs import stream_for_parsing
from tickwright.schemas import DETAIL_SCHEMA, SUMMARY_SCHEMA, VARIANT_DETAIL_SCHEMA
from tickwright.sources.offsets import EARLIEST
from tickwright.sources.tables import read_table, get_table_location
from tickwright.sources.topic import FolderTopic
from tickwright.storage.batch_table import BatchTable, write_and_read_back
from tickwright.storage.location import Location, create_workspace
from tickwright.storage.warehouse import Warehouse
from tickwright.streaming.producer import REJECTED_FRAME_SCHEMA, start_producer
from tickwright.streaming.runner import AVAILABLE_NOW_TRIGGER, drain


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the detail and summary tables, then rerun setup to show it is idempotent.

    Returns one row per stored column, with its position, type, row count and null count.
    """
    warehouse = Warehouse.in_workspace(create_workspace(spark, "warehouse"))
    table_names = ["detail", "summary"]
    schemas = [DETAIL_SCHEMA, SUMMARY_SCHEMA]
    warehouse.setup(table_names, schemas)
    warehouse.insert("detail", read_table(spark, data_dir, "trades"))
    warehouse.insert("summary", read_table(spark, data_dir, "summary_log"))
    warehouse.setup(table_names, schemas)
    return warehouse.describe("detail").unionByName(warehouse.describe("summary"))


def condition_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades and symbols per condition code.

    The counts come from a detail table that stores conditions in a variant column. Trades without
    any code are counted under a null code; unknown codes have a null meaning.
    """
    warehouse = Warehouse.in_workspace(create_workspace(spark, "conditions"))
    warehouse.setup(["detail"], [VARIANT_DETAIL_SCHEMA])
    warehouse.insert("detail", read_table(spark, data_dir, "trades"))
    return count_condition_usage(
        warehouse.read("detail"), read_table(spark, data_dir, "condition_codes")
    )


def _load_warehouse(
    topic: Location, workspace: Location, **config_overrides: float
) -> Warehouse:
    warehouse = Warehouse.in_workspace(workspace)
    config = AppConfig(
        source=SourceConfig(path=topic.path, start=EARLIEST),
        output=OutputConfig(
            database=warehouse.database,
            path=warehouse.path,
            dead_letter_path=(workspace / "dead_letters").path,
        ),
        checkpoint_root=(workspace / "checkpoints").path,
        drain=True,
        **config_overrides,
    )
    run_app(workspace.spark, config)
    return warehouse


def detail_and_summary_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the application until the topic is fully consumed, then aggregate its output.

    Returns one row per symbol, with its detail row count, its summary group count and the sum of
    those groups' latest means.
    """
    topic = get_table_location(spark, data_dir, "topic_records")
    warehouse = _load_warehouse(topic, create_workspace(spark, "app"))
    detail_counts = (
        warehouse.read("detail").groupBy("symbol").agg(count("*").alias("detail_rows"))
    )
    summary_totals = (
        get_latest_revisions(warehouse.read("summary"))
        .groupBy("symbol")
        .agg(
            count("*").alias("summary_groups"),
            F.sum("price_volume_multiply").alias("mean_total"),
        )
    )
    return lookup_join(detail_counts, summary_totals, ["symbol"], "left")


def feed_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from ticker lists and frames through the topic to both tables.

    Trades for symbols that their connection did not subscribe to are filtered out. Returns one row
    per summary group, with its detail row count and latest mean.
    """
    workspace = create_workspace(spark, "chain")
    validated_tickers = validate_tickers(
        read_table(spark, data_dir, "ticker_lists"),
        read_table(spark, data_dir, "symbol_lookups"),
    )
    topic = FolderTopic(workspace / "topic")
    producer = start_producer(
        stream_for_parsing(spark, data_dir, "feed_messages"),
        topic,
        BatchTable(workspace / "rejected_frames", REJECTED_FRAME_SCHEMA),
        workspace / "checkpoints" / "producer",
        subscriptions=write_and_read_back(
            group_subscriptions_by_connection(validated_tickers),
            workspace / "subscriptions",
        ),
        trigger=AVAILABLE_NOW_TRIGGER,
    )
    drain(producer)
    warehouse = _load_warehouse(topic.location, workspace, lateness_seconds=math.inf)
    detail_counts = (
        warehouse.read("detail")
        .groupBy(*SUMMARY_KEY)
        .agg(count("*").alias("detail_rows"))
    )
    latest_means = get_latest_revisions(warehouse.read("summary")).select(
        *SUMMARY_KEY, "price_volume_multiply"
    )
    return lookup_join(detail_counts, latest_means, SUMMARY_KEY, "left")

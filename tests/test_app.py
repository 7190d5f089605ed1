"""End-to-end tests of the producer, ingest application and CLI, from config to output tables."""

import json
import os
import signal
import threading
import time
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain
from tests.support.compare import assert_same_rows, to_rows
from tickwright import cli
from tickwright.app import SESSION_CHECKPOINTS, checkpoint_root, run_app, run_producer
from tickwright.config import (
    AppConfig,
    ConfigError,
    FeedConfig,
    OutputConfig,
    SourceConfig,
)
from tickwright.maintenance.detail import PartitionedDetailTable
from tickwright.maintenance.summaries import SummaryLogTable
from tickwright.plans.registry import get_all_jobs
from tickwright.schemas import TRADE_SCHEMA
from tickwright.session import settings
from tickwright.sources.topic import FolderTopic
from tickwright.storage.location import generate_unique_name

SETTINGS = """
checkpoint_root = "${HOME_FOLDER}/checkpoints"
summarize_untimed = false
drain = true

[feed]
path = "${HOME_FOLDER}/frames"
rejected_path = "${HOME_FOLDER}/rejected"

[source]
path = "${HOME_FOLDER}/topic"
start = "earliest"

[filter]
message_types = ["trade"]
drop_null_trades = true

[output]
database = "${DATABASE}"
path = "${HOME_FOLDER}/warehouse"
variant_conditions = true
"""


def frame(*trades, kind="trade"):
    return json.dumps({"data": trades, "type": kind})


def test_writes_both_tables_exactly_once_across_restarts(spark, tmp_path, monkeypatch):
    database = f"test_{generate_unique_name()}"
    monkeypatch.setenv("HOME_FOLDER", str(tmp_path))
    monkeypatch.setenv("DATABASE", database)
    (tmp_path / "app.toml").write_text(SETTINGS)
    (tmp_path / "frames").mkdir()

    trade = {"c": ["1"], "p": 2.0, "s": "A", "t": 1_700_000_000_123, "v": 1.0}
    batches = (
        [
            frame(trade, None, {"s": "UNTIMED"}),
            frame(trade, kind="news"),
            '{"type":"ping"}',
        ],
        [frame(trade | {"p": 4.0})],
    )
    for batch_index, frames in enumerate(batches):
        (tmp_path / "frames" / f"{batch_index}.jsonl").write_text("\n".join(frames))
        for command in ("produce", "ingest"):
            cli.main([command, str(tmp_path / "app.toml")], lambda: spark)

    detail_df = spark.sql(
        f"SELECT symbol, to_json(trade_conditions) FROM {database}.detail"
    )
    assert sorted(map(tuple, detail_df.collect())) == [("A", '["1"]')] * 2 + [
        ("UNTIMED", None)
    ]
    revisions = spark.table(f"{database}.summary").orderBy("ingest_timestamp").collect()
    assert [row.price_volume_multiply for row in revisions] == [2.0, 3.0]
    assert pq.read_table(tmp_path / "rejected")["rejection"].to_pylist() == ["ping"]


@pytest.fixture
def config(hostile, tmp_path):
    """Return a config that reads a topic with corrupt records and writes to a named data source."""
    output = OutputConfig(
        format="org.apache.spark.sql.parquet",
        table_option="path",
        detail_table=str(tmp_path / "detail"),
        summary_table=str(tmp_path / "summary"),
        dead_letter_path=str(tmp_path / "dead_letters"),
    )
    source = SourceConfig(path=hostile.file("topic_records"), start="earliest")
    return AppConfig(source, output, str(tmp_path / "checkpoints"), drain=True)


def test_console_preview_prints_without_affecting_next_run(
    spark, hostile, config, capsys
):
    trades = plain.topic_trades(hostile.rows("topic_records"))
    run_app(spark, replace(config, output=replace(config.output, format="console")))
    assert f"detail: {len(trades)} rows" in capsys.readouterr().out
    assert not Path(config.output.detail_table).exists()
    assert not Path(config.output.dead_letter_path).exists()
    run_app(spark, config)
    assert_same_rows(
        spark.read.parquet(config.output.detail_table).select(*TRADE_SCHEMA.names),
        trades,
    )


def test_replaced_tables_are_repopulated(spark, config, tmp_path):
    destination = {
        "database": f"test_{generate_unique_name()}",
        "path": str(tmp_path / "warehouse"),
    }
    row_counts = []
    for replace_tables in (False, True, False):
        output = OutputConfig(
            **destination,
            dead_letter_path=str(tmp_path / "dead"),
            replace=replace_tables,
        )
        run_app(spark, replace(config, output=output))
        row_counts.append(
            [
                spark.table(f"{output.database}.{t}").count()
                for t in ("detail", "summary")
            ]
        )
    assert all(row_counts[0]) and row_counts == row_counts[:1] * 3


def test_partitioned_tables_apply_retention_and_quarantine_future_trades(
    spark, hostile, config, folder
):
    future_path = (folder / "future").path
    output = OutputConfig(
        "dated", path=folder.path, keep_days=3, future_trades_path=future_path
    )
    output = replace(output, dead_letter_path=config.output.dead_letter_path)
    run_app(spark, replace(config, output=output))

    trades = plain.topic_trades(hostile.rows("topic_records"))
    detail_table = PartitionedDetailTable(folder / "detail")
    null_timestamp_count = sum(trade["trade_timestamp"] is None for trade in trades)
    tier_counts = dict(
        detail_table.totals_by_tier().groupBy("tier").sum("trade_count").collect()
    )
    assert tier_counts == {
        "detail": null_timestamp_count,
        "history": len(trades) - null_timestamp_count,
    }
    quarantined = to_rows(spark.read.parquet(future_path, recursiveFileLookup=True))
    summary_keys = set(
        map(plain.SUMMARY_KEY, to_rows(SummaryLogTable(folder / "summary").read()))
    )
    all_keys = set(map(plain.SUMMARY_KEY, trades))
    assert (
        summary_keys
        < all_keys
        == summary_keys.union(map(plain.SUMMARY_KEY, quarantined))
    )


def test_producer_validates_tickers_on_every_start(spark, folder, tmp_path):
    paths = {
        f"{name}_path": str(tmp_path / name)
        for name in ("rejected", "lookups", "reports")
    }
    feed = FeedConfig(str(tmp_path / "frames"), tickers="['A', 'B']", **paths)
    topic = FolderTopic(folder / "topic")
    config = AppConfig(SourceConfig(topic.location.path), feed=feed, drain=True)
    (tmp_path / "frames").mkdir()
    for run_index, ticker in enumerate("AB"):
        spark.sql(
            f"SELECT {run_index}L AS lookup_id, 0L AS connection_id, '{ticker}' AS ticker,"
            f" now() AS looked_up_at, array(struct('{ticker}' AS symbol)) AS results"
        ).write.mode("append").parquet(feed.lookups_path)
        (tmp_path / "frames" / f"{run_index}.jsonl").write_text(
            frame(*({"s": s} for s in "ABC"))
        )
        validation = run_producer(
            spark, replace(config, checkpoint_root=str(tmp_path / "state"))
        )
        assert validation.refused.count() == 1 - run_index
    published = [plain.topic_trades([record]) for record in to_rows(topic.read())]
    assert sorted([trade["symbol"] for trade in trades] for trades in published) == [
        ["A"],
        ["A", "B"],
    ]


def test_corrupt_record_stops_both_streams_without_dead_letter_path(spark, config):
    strict_config = replace(
        config, output=replace(config.output, dead_letter_path=None), drain=False
    )
    with pytest.raises(
        StreamingQueryException, match="undecodable record in partition"
    ):
        run_app(spark, strict_config)
    assert not spark.streams.active


def test_sigterm_stops_active_streams(spark, config, monkeypatch):
    monkeypatch.setattr(AppConfig, "load", lambda path: replace(config, drain=False))
    root = Path(config.checkpoint_root)

    def terminate_after_first_commits():
        deadline = time.monotonic() + 120
        while (
            len(list(root.glob("*/progress/commits/0"))) < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_after_first_commits, daemon=True).start()
    cli.main(["ingest", "app.toml"], lambda: spark)
    assert len(list(root.glob("*/progress/commits/0"))) == 2
    assert not spark.streams.active


def test_checkpoint_root_falls_back_to_session_config(spark, config):
    config = replace(config, checkpoint_root=None)
    with pytest.raises(ConfigError, match="checkpoint_root"):
        checkpoint_root(spark, config)
    with settings(spark, {SESSION_CHECKPOINTS: "/shared/streams"}):
        assert checkpoint_root(spark, config).path == "/shared/streams"


def test_config_parses_start_time_and_applies_defaults(tmp_path):
    config_file = tmp_path / "app.toml"
    config_file.write_text(
        '[source]\nservers = "host:1"\ntopic = "t"\nstart = 2024-03-14T15:00:00Z'
    )
    config = AppConfig.load(str(config_file))
    assert config.source.start == datetime(2024, 3, 14, 15, tzinfo=UTC)
    assert (config.lateness.seconds, config.summary_interval_seconds) == (15, 10)
    assert replace(config, lateness_seconds=float("inf")).lateness is None


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("", "lacks a setting"),
        ('[source]\npath = "a"\ncolour = 1', "colour"),
        ('[source]\npath = "a"\nservers = "b"\ntopic = "c"', "either a path"),
        ('[source]\npath = "a"\nstart = "soon"', "start must be"),
        ('[source]\npath = "${NO_SUCH_VARIABLE}"', "NO_SUCH_VARIABLE"),
        ("[source", "cannot read"),
    ],
)
def test_invalid_config_is_reported_before_spark_starts(
    tmp_path, capsys, text, complaint
):
    (tmp_path / "app.toml").write_text(text)
    with pytest.raises(SystemExit):
        cli.main(["ingest", str(tmp_path / "app.toml")], pytest.fail)
    assert complaint in capsys.readouterr().err


def test_example_configs_load_without_exposing_password(monkeypatch):
    # Dummy credentials for testing only.
    monkeypatch.setenv("WAREHOUSE_USER", "someone")
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "not-a-secret")
    examples = list((Path(__file__).parents[1] / "examples").glob("*.toml"))
    assert examples
    for config_file in examples:
        assert "not-a-secret" not in repr(AppConfig.load(str(config_file)))


def test_jobs_are_listed_and_run_by_name(spark, hostile, tmp_path, capsys):
    cli.main(["jobs"], pytest.fail)
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    cli.main(["jobs", "ticker_board"], pytest.fail)
    assert "One row per instrument" in capsys.readouterr().out
    output_path = tmp_path / "board"
    cli.main(
        ["run", "ticker_board", hostile.path, "--output", str(output_path)],
        lambda: spark,
    )
    assert len(pq.read_table(output_path)) == len(hostile.rows("instruments"))


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in get_all_jobs() if f"`{name}`" not in readme] == []

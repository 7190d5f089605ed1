"""Application configuration, loaded from a TOML file."""

import math
import os
import re
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from pathlib import Path
from typing import Any

from tickwright.operators.messages import ALL_TRADES, TradeFilter
from tickwright.schemas import Envelope
from tickwright.sources.offsets import (
    EARLIEST,
    LATEST,
    StartPosition,
    is_start_position,
)
from tickwright.streaming.summary import (
    MAX_CLOCK_SKEW,
    DEFAULT_WATERMARK_DELAY,
    SUMMARY_INTERVAL,
)


class ConfigError(ValueError):
    """Raised when the configuration is incomplete or inconsistent."""


@dataclass(frozen=True)
class SourceConfig:
    """Source settings: Kafka ``servers`` and a ``topic``, or the ``path`` of a file-based topic."""

    path: str | None = None
    servers: str | None = None
    topic: str | None = None
    start: StartPosition = LATEST
    schema_file: str | None = None
    native_codec: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if bool(self.path) == bool(self.servers) or bool(self.servers) != bool(
            self.topic
        ):
            raise ConfigError("a source needs either a path, or servers and a topic")
        if not is_start_position(self.start):
            raise ConfigError(f"start must be {EARLIEST!r}, {LATEST!r} or a time")

    @property
    def envelope(self) -> Envelope:
        return Envelope.load(self.schema_file, self.native_codec)


@dataclass(frozen=True)
class OutputConfig:
    """Output settings for the detail and summary tables.

    ``format`` is ``parquet`` for tables in Spark's catalog, ``console`` for a preview, or the name
    of any other Spark data source, which receives each table name through ``table_option``. With
    ``dated``, the tables are stored under ``path``, partitioned by trade date and compacted
    nightly; compaction rolls up trades older than ``keep_days`` into hourly totals.
    """

    format: str = "parquet"
    database: str = "market"
    path: str | None = None
    detail_table: str = "detail"
    summary_table: str = "summary"
    dead_letter_path: str | None = None
    variant_conditions: bool = False
    replace: bool = False
    table_option: str = "dbtable"
    create_tables: bool = True
    keep_days: int | None = None
    future_trades_path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.format == "dated" and (
            not self.path or self.variant_conditions or self.replace
        ):
            raise ConfigError(
                "dated tables need a path, and cannot be variant or replaced"
            )
        if self.format != "dated" and self.keep_days is not None:
            raise ConfigError("keep_days applies only to dated tables")


@dataclass(frozen=True)
class FeedConfig:
    """Producer settings: input frames, the path for rejected frames, and ticker subscriptions.

    With ``format`` 'lines', ``path`` holds text files with the frames of ``connection_id``, which
    subscribes to ``tickers``. With 'table', it is a Parquet table of frames from many connections,
    whose ticker lists are in a table at ``ticker_lists_path``. Tickers are validated against the
    symbol search responses at ``lookups_path``, and the results are written under
    ``reports_path``. If no tickers are configured, all trades are sent.
    """

    path: str
    rejected_path: str
    format: str = "lines"
    connection_id: int = 0
    tickers: str | None = None
    ticker_lists_path: str | None = None
    lookups_path: str | None = None
    reports_path: str | None = None

    def __post_init__(self) -> None:
        if self.format not in ("lines", "table"):
            raise ConfigError("the feed's format must be 'lines' or 'table'")
        if not isinstance(self.tickers, str | None) or (
            self.tickers and self.ticker_lists_path
        ):
            raise ConfigError(
                "give either tickers, as one text, or a ticker_lists_path"
            )
        if self.has_tickers and not (self.lookups_path and self.reports_path):
            raise ConfigError("tickers need a lookups_path and a reports_path")

    @property
    def has_tickers(self) -> bool:
        return self.tickers is not None or self.ticker_lists_path is not None


@dataclass(frozen=True)
class AppConfig:
    """Top-level settings. With ``drain``, the application stops once it has read all its input.

    ``checkpoint_root`` defaults to the session's ``spark.sql.streaming.checkpointLocation``.
    An infinite ``lateness_seconds`` never drops late data or evicts state. Summary groups without
    a timestamp are never finalized; disable ``summarize_untimed`` to keep no state for them. If
    ``output.future_trades_path`` is set, trades timestamped more than ``allowed_lead_seconds``
    after their arrival are written there instead of to the summary.
    """

    source: SourceConfig
    output: OutputConfig = OutputConfig()
    checkpoint_root: str | None = None
    feed: FeedConfig | None = None
    filter: TradeFilter = ALL_TRADES
    lateness_seconds: float = DEFAULT_WATERMARK_DELAY.total_seconds()
    allowed_lead_seconds: float = MAX_CLOCK_SKEW.total_seconds()
    summary_interval_seconds: float = SUMMARY_INTERVAL.total_seconds()
    summarize_untimed: bool = True
    drain: bool = False

    @property
    def lateness(self) -> timedelta | None:
        seconds = self.lateness_seconds
        return timedelta(seconds=seconds) if math.isfinite(seconds) else None

    @classmethod
    def load(cls, path: str) -> "AppConfig":
        """Load a TOML file, expanding ``${NAME}`` environment variables in string values."""
        try:
            values = _expand_env_vars(
                tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"cannot read {path}: {error}") from error
        try:
            sections = _SECTIONS.keys() & values.keys()
            return cls(
                **values | {name: _SECTIONS[name](**values[name]) for name in sections}
            )
        except TypeError as error:
            raise ConfigError(
                f"{path} lacks a setting or has an unknown one: {error}"
            ) from error


_SECTIONS = dict(
    source=SourceConfig, output=OutputConfig, feed=FeedConfig, filter=TradeFilter
)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    if isinstance(value, str):
        return re.sub(r"\$\{(\w+)\}", lambda match: _get_env_var(match[1]), value)
    return value


def _get_env_var(name: str) -> str:
    if name not in os.environ:
        raise ConfigError(f"the environment variable {name} is not set")
    return os.environ[name]

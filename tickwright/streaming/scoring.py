"""Streaming anomaly scoring for trades."""

from pyspark.sql import DataFrame

from tickwright.models.anomalies import (
    BIN_COUNT_SCHEMA,
    LAST_TRADE_SCHEMA,
    SCORE_SCHEMA,
    fit_bin_counts,
    get_last_trades,
    extract_binned_features,
    score,
)
from tickwright.storage.batch_table import BatchTable
from tickwright.storage.location import Location
from tickwright.storage.versioned_table import VersionedTable
from tickwright.streaming.live_tables import LiveTable


class AnomalyScorer:
    """Scores streaming trades against a persisted model of per-symbol feature bin counts."""

    def __init__(self, location: Location, instruments: DataFrame):
        self._location = location
        self._instruments = instruments
        self._habits = VersionedTable(location / "habits", BIN_COUNT_SCHEMA)
        self._memory = VersionedTable(location / "memory", LAST_TRADE_SCHEMA)
        self._scores = BatchTable(location / "table", SCORE_SCHEMA)

    def fit(self, historical_trades: DataFrame) -> None:
        """Fit and persist the model. A running stream picks it up in its next micro-batch.

        The first fit also initializes the state table with each symbol's last trade, which serves
        as the previous trade when scoring that symbol's first streamed trade.
        """
        self._habits.replace(fit_bin_counts(extract_binned_features(historical_trades)))
        if not self._memory.exists():
            self._memory.replace(get_last_trades(historical_trades))

    def scores(self, trades: DataFrame) -> LiveTable:
        """Score each trade in a stream that starts where the training data ends."""
        return LiveTable(self._location, self._scores.read, trades, self._score_batch)

    def _score_batch(self, batch_df: DataFrame, batch_id: str) -> None:
        if self._memory.has_batch(batch_id):
            return
        previous = self._memory.read()
        latest = get_last_trades(batch_df)
        scores = score(
            extract_binned_features(batch_df, previous),
            self._habits.read(),
            self._instruments,
        )
        self._scores.append(scores, batch_id)
        self._memory.replace(
            previous.join(latest, "symbol", "anti").unionByName(latest), batch_id
        )

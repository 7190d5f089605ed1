"""A type 2 slowly changing dimension (SCD2) of symbol descriptions, built from symbol lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, max_by, posexplode, struct

from tickwright.operators.cuts import Cuts
from tickwright.operators.joins import lookup_join, get_time_range
from tickwright.operators.ordered import SlicedSeries, running_last, running_sum
from tickwright.schemas import INT, LONG, STRING, TIMESTAMP, build_schema
from tickwright.storage.location import Location, materialize
from tickwright.storage.versioned_table import VersionedTable

SYMBOL_VERSION_SCHEMA = build_schema(
    symbol=STRING,
    version_no=INT,
    description=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
SYMBOL_OBSERVATION_SCHEMA = build_schema(
    symbol=STRING, description=STRING, valid_from=TIMESTAMP, lookup_id=LONG, place=INT
)


class SymbolHistoryTable:
    """One row per version of a symbol's description; the current version has a null ``valid_to``."""

    def __init__(self, location: Location):
        self.table = VersionedTable(location / "table", SYMBOL_VERSION_SCHEMA)
        self._sightings = VersionedTable(
            location / "sightings", SYMBOL_OBSERVATION_SCHEMA
        )

    def merge(self, lookups: DataFrame) -> None:
        """Open and close versions from lookups, which may be replayed or arrive out of order.

        A symbol's versions are recomputed from its earliest new observation onward. Observations
        are committed last, so an interrupted merge can safely be retried.
        """
        valid_from = col("valid_from")
        recompute_from = col("since")
        existing_obs = self._sightings.read().filter(
            valid_from.between(*get_time_range(lookups, "looked_up_at"))
        )
        staged_folders = self._sightings.stage(
            _sightings(lookups.join(existing_obs, "lookup_id", "anti"))
        )
        if not staged_folders:
            return
        new_obs = self._sightings.read(staged_folders)
        affected_symbols = new_obs.groupBy("symbol").agg(
            F.min(valid_from).alias("since")
        )
        recent_obs = (
            self._sightings.read()
            .filter(valid_from >= get_time_range(new_obs, "valid_from")[0])
            .union(new_obs)
        )
        recent_obs = (
            lookup_join(recent_obs, affected_symbols, ["symbol"])
            .filter(valid_from >= recompute_from)
            .drop("since")
        )

        stored_versions = lookup_join(self.read(), affected_symbols, ["symbol"], "left")
        is_unaffected = recompute_from.isNull() | (
            col("valid_to") < recompute_from
        ).eqNullSafe(True)
        reopened = stored_versions.filter(
            ~is_unaffected & (valid_from < recompute_from)
        ).drop("since", "valid_to")
        recomputed = _apply_scd2_changes(reopened, materialize(recent_obs))
        self.table.replace(
            stored_versions.filter(is_unaffected).drop("since").unionByName(recomputed)
        )
        self._sightings.commit(staged_folders)

    def read(self) -> DataFrame:
        return self.table.read()


def _sightings(lookups: DataFrame) -> DataFrame:
    """Explode lookup results with a symbol and description into ``SYMBOL_OBSERVATION_SCHEMA`` rows."""
    return (
        lookups.select("*", posexplode("results").alias("place", "result"))
        .select(
            "result.*", col("looked_up_at").alias("valid_from"), "lookup_id", "place"
        )
        .dropna(subset=["symbol", "description"])
    )


def _apply_scd2_changes(
    current_versions: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the current versions, closed where superseded, plus a new version for each change."""
    description = col("description")
    deduplicated = observations.groupBy("valid_from", "symbol").agg(
        max_by(description, struct("lookup_id", "place")).alias("description")
    )
    boundaries = Cuts.sampled(observations, ["symbol"], ["valid_from"])
    timeline = SlicedSeries.at(
        boundaries, current_versions.unionByName(deduplicated, allowMissingColumns=True)
    )
    with_previous = timeline.preceding(previous=running_last(description)).rows
    version_starts = materialize(
        with_previous.filter(~description.eqNullSafe(col("previous")))
    )
    return (
        SlicedSeries.at(boundaries, version_starts)
        .running(version_no=running_sum(coalesce("version_no", lit(1))))
        .nearby(1, lambda window: {"valid_to": lead("valid_from").over(window)})
        .withColumn("version_no", col("version_no").cast("int"))
        .select(*SYMBOL_VERSION_SCHEMA.names)
    )

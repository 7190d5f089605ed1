"""Reconcile trades with the tape, a second source that includes corrections and cancellations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, max_by, struct

from tickwright.functions.clock import (
    HOUR,
    MILLISECOND,
    SECOND,
    floor_time,
    interval_index,
    to_micros,
    micros_between,
    shift_time,
)
from tickwright.functions.trade import is_finite
from tickwright.operators.joins import TimeSpans, lookup_join, collect_time_spans
from tickwright.operators.selection import (
    deduplicate_by_uuid,
    filter_with_symbol_and_time,
)
from tickwright.storage.batch_table import materialize_with_size_stats

# Maximum clock skew allowed between the two sources for the same trade.
CLOCK_TOLERANCE = SECOND

MATCH_KEY = ("symbol", "price", "volume")


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the highest-revision report for each ``trade_ref``, including cancellations."""
    fields = [name for name in reports.columns if name != "trade_ref"]
    latest = max_by(struct(*fields), struct("revision", "report_id"))
    return (
        reports.groupBy("trade_ref")
        .agg(latest.alias("newest"))
        .select("trade_ref", "newest.*")
    )


def filter_active_reports(latest_reports: DataFrame) -> DataFrame:
    """Filter out cancellations from the current reports."""
    return latest_reports.filter(col("report_kind") != "cancel")


def _as_trades(reports: DataFrame) -> DataFrame:
    return reports.withColumnsRenamed(
        {"executed_at": "trade_timestamp", "quantity": "volume"}
    )


def _filter_matchable_trades(trades: DataFrame) -> DataFrame:
    return filter_with_symbol_and_time(trades).filter(
        is_finite("price") & is_finite("volume")
    )


def _get_tape_trades(reports: DataFrame) -> DataFrame:
    trades = _filter_matchable_trades(
        _as_trades(filter_active_reports(current_reports(reports)))
    )
    return trades.select("trade_ref", *MATCH_KEY, "trade_timestamp")


def _filter_to_covered_hours(trades: DataFrame, reference: DataFrame) -> DataFrame:
    """Filter trades to the UTC hours present in ``reference``, since the tape covers few hours."""
    candidates = trades.filter(
        collect_time_spans(reference, "trade_timestamp", HOUR).hold("trade_timestamp")
    )
    hour = interval_index("trade_timestamp", HOUR).alias("hour_no")
    hours = materialize_with_size_stats(reference.select(hour).distinct())
    return lookup_join(candidates.select("*", hour), hours, ["hour_no"], "semi").drop(
        "hour_no"
    )


def _explode_tolerance_bounds() -> Column:
    """Explode a trade's timestamp into the lower and upper bounds of its tolerance range."""
    bounds = (
        shift_time("trade_timestamp", offset)
        for offset in (-CLOCK_TOLERANCE, CLOCK_TOLERANCE)
    )
    return explode(array(*bounds))


def reconcile(trades: DataFrame, reports: DataFrame) -> DataFrame:
    """Count matched, detail-only and tape-only trades per symbol and hour covered by the tape.

    Identical trades match one-to-one, so comparing counts is enough and no pairwise join is needed.
    """
    tape = materialize_with_size_stats(_get_tape_trades(reports))
    covered = _filter_to_covered_hours(_filter_matchable_trades(trades), tape)
    detail = deduplicate_by_uuid(covered, "price", "volume")
    matched = least("in_detail", "on_tape")
    return (
        detail.unionByName(tape, allowMissingColumns=True)
        .groupBy(*MATCH_KEY, floor_time("trade_timestamp", MILLISECOND).alias("time"))
        .agg(count("uuid").alias("in_detail"), count("trade_ref").alias("on_tape"))
        .groupBy("symbol", floor_time("time", HOUR).alias("hour_start"))
        .agg(
            F.sum(matched).alias("matched"),
            F.sum(col("in_detail") - matched).alias("only_detail"),
            F.sum(col("on_tape") - matched).alias("only_tape"),
        )
    )


def find_missing_from_detail(
    read_trades: Callable[[TimeSpans], DataFrame], reports: DataFrame
) -> DataFrame:
    """Return tape trades with no match in the detail table within the clock tolerance.

    ``read_trades`` must return at least the stored trades in the given time spans. Trades with the
    same match key are aggregated to their first and last timestamp per tolerance-sized bucket, so a
    report joins at most four rows regardless of how many duplicates are stored.
    """
    time = col("trade_timestamp")
    candidates = materialize_with_size_stats(_get_tape_trades(reports))
    covered_spans = collect_time_spans(candidates, "trade_timestamp", CLOCK_TOLERANCE)
    bucket_bounds = (
        _filter_matchable_trades(read_trades(covered_spans))
        .filter(covered_spans.hold("trade_timestamp"))
        .groupBy(floor_time(time, CLOCK_TOLERANCE).alias("trade_timestamp"), *MATCH_KEY)
        .agg(F.min(time).alias("first"), F.max(time).alias("last"))
    )
    within_tolerance = time.between(
        shift_time("first", -CLOCK_TOLERANCE), shift_time("last", CLOCK_TOLERANCE)
    )
    missing = _join_matching_trades(candidates, bucket_bounds, "anti", within_tolerance)
    return missing.withColumn("trade_timestamp", floor_time(time, MILLISECOND))


def get_initial_reports(reports: DataFrame) -> DataFrame:
    """Return reports of kind ``new``, including resent ones, using the trade column names."""
    initial_reports = _as_trades(reports.filter(col("report_kind") == "new"))
    return initial_reports.select(
        "report_id", "trade_ref", "trade_timestamp", *MATCH_KEY
    )


def match_reports(initial_reports: DataFrame, trades: DataFrame) -> DataFrame:
    """Left join initial reports to matching trades within the tolerance (null uuid if none)."""
    candidates = deduplicate_by_uuid(trades, "price", "volume").dropna()
    gap = micros_between("traded_at", "trade_timestamp")
    pairs = _join_matching_trades(
        initial_reports, candidates, "left", F.abs(gap) <= to_micros(CLOCK_TOLERANCE)
    )
    return pairs.select(
        "report_id",
        "uuid",
        "trade_ref",
        "symbol",
        gap.alias("clock_gap_us"),
        col("trade_timestamp").alias("executed_at"),
    )


def _join_matching_trades(
    reports: DataFrame, trades: DataFrame, how: str, time_condition: Column
) -> DataFrame:
    """Join on the match key and ``time_condition``, where the trade's timestamp is ``traded_at``.

    The join key includes a time bucket to avoid skew on common prices and volumes. Buckets are
    twice as wide as the tolerance, and each trade is replicated to the two its range overlaps.
    """
    bucket_width = 2 * CLOCK_TOLERANCE
    bucketed_trades = (
        trades.withColumn("cell", _explode_tolerance_bounds())
        .withColumn("cell", interval_index("cell", bucket_width))
        .withColumnRenamed("trade_timestamp", "traded_at")
    )
    bucketed_reports = reports.withColumn(
        "cell", interval_index("trade_timestamp", bucket_width)
    )
    return lookup_join(
        bucketed_reports, bucketed_trades, ["cell", *MATCH_KEY], how, time_condition
    ).drop("cell")

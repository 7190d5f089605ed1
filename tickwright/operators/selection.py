"""Shared filters, projections and orderings for analyses of the detail table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from tickwright.functions.trade import ARRIVAL_ORDER, TRADE_ORDER, is_positive
from tickwright.operators.ordered import SlicedSeries


def filter_with_symbol_and_time(trades: DataFrame) -> DataFrame:
    """Return trades with a non-null symbol and timestamp."""
    return trades.filter(isnotnull("symbol") & isnotnull("trade_timestamp"))


def filter_valid_price(trades: DataFrame) -> DataFrame:
    """Return trades with a symbol, a timestamp and a finite positive price."""
    return filter_with_symbol_and_time(trades).filter(is_positive("price"))


def filter_valid_price_and_volume(trades: DataFrame) -> DataFrame:
    """Return trades with a symbol, a timestamp and a finite positive price and volume."""
    return filter_valid_price(trades).filter(is_positive("volume"))


def select_trade_columns(trades: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``uuid``, ``symbol``, ``trade_timestamp`` and any additional ``columns``."""
    return trades.select("uuid", "symbol", "trade_timestamp", *columns)


def deduplicate_by_uuid(trades: DataFrame, *columns: str | Column) -> DataFrame:
    """Apply ``select_trade_columns`` and drop duplicate rows.

    Rows with the same uuid are identical, so this runs as a hash aggregate that removes duplicates
    before the shuffle.
    """
    return select_trade_columns(trades, *columns).distinct()


def order_by_trade_time(trades: DataFrame) -> SlicedSeries:
    """Return each symbol's trades, deduplicated by uuid, in trade time order."""
    return SlicedSeries.by_size(trades, ["symbol"], TRADE_ORDER).distinct()


def order_by_arrival(trades: DataFrame) -> SlicedSeries:
    """Return each symbol's trades, deduplicated by uuid, in ingestion order."""
    return SlicedSeries.by_size(trades, ["symbol"], ARRIVAL_ORDER).distinct()

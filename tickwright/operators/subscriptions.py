"""Parse ticker lists, validate them against symbol lookups and instruments, and suggest fixes."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_set,
    concat,
    count_distinct,
    explode,
    format_string,
    isnotnull,
    left,
    length,
    levenshtein,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    translate,
    trim,
    when,
    xxhash64,
)

from tickwright.operators.joins import max_subquery, lookup_join

# Template for the feed's subscribe request, with a placeholder for the ticker.
SUBSCRIBE_REQUEST = '{"type":"subscribe","symbol":"%s"}'
MAX_TYPOS = 2

# Possessive quantifiers disable backtracking, so long lists cannot overflow the stack.
_TICKER_PATTERN = r"""[^'"\\\r\n]*+"""
_QUOTED_TICKER_PATTERN = f"""(?:'{_TICKER_PATTERN}'|"{_TICKER_PATTERN}")"""
_TICKER_LIST_PATTERN = rf"\A *+\[ *+(?:{_QUOTED_TICKER_PATTERN}(?: *+, *+{_QUOTED_TICKER_PATTERN})*+ *+,? *+)?\] *+\z"


def _is_well_formed() -> Column:
    return isnotnull("tickers") & col("tickers").rlike(_TICKER_LIST_PATTERN)


def malformed_lists(ticker_lists: DataFrame) -> DataFrame:
    """Return connections whose ticker list is null or not of the form ``['AB', "CD",]``."""
    return ticker_lists.filter(~_is_well_formed())


def parse_requested_tickers(ticker_lists: DataFrame) -> DataFrame:
    """Explode each well-formed list into one row per ticker, with a 1-based ``list_position``."""
    tickers = regexp_extract_all("tickers", lit(f"""['"]({_TICKER_PATTERN})['"]"""))
    return (
        ticker_lists.filter(_is_well_formed())
        .select(
            "connection_id", "opened_at", posexplode(tickers).alias("index", "ticker")
        )
        .withColumn("list_position", col("index") + 1)
        .drop("index")
    )


def validate_tickers(ticker_lists: DataFrame, lookups: DataFrame) -> DataFrame:
    """Mark each requested ticker ``subscribed`` if its latest lookup returned an exact match."""
    keys = ["connection_id", "ticker"]
    exact_match = array_contains("results.symbol", col("ticker"))
    latest_lookups = lookups.groupBy(*keys).agg(
        max_by(exact_match, struct("looked_up_at", "lookup_id")).alias("found")
    )
    subscribed = col("found").eqNullSafe(True)
    return lookup_join(
        parse_requested_tickers(ticker_lists), latest_lookups, keys, "left"
    ).select(
        "connection_id",
        "list_position",
        "ticker",
        subscribed.alias("subscribed"),
        when(subscribed, format_string(SUBSCRIBE_REQUEST, "ticker")).alias("request"),
    )


def group_subscriptions_by_connection(validated: DataFrame) -> DataFrame:
    """Collect each connection's ``subscriptions``, a set bounded by the size of its ticker list."""
    return (
        validated.filter("subscribed")
        .groupBy("connection_id")
        .agg(collect_set("ticker").alias("subscriptions"))
    )


def filter_subscribed_messages(
    messages: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Filter each ``message`` to its connection's subscribed trades, dropping empty messages."""
    subscribed_trades = F.filter(
        "message.data", lambda trade: array_contains("subscriptions", trade["s"])
    )
    return (
        lookup_join(messages, subscriptions, ["connection_id"])
        .withColumn("message", col("message").withField("data", subscribed_trades))
        .filter(array_size("message.data") > 0)
        .drop("subscriptions")
    )


def filter_subscribed_trades(
    trades: DataFrame, ticker_lists: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return trades whose symbol was requested by any connection and exists in ``instruments``."""
    requested = (
        parse_requested_tickers(ticker_lists)
        .select(col("ticker").alias("symbol"))
        .distinct()
    )
    symbols = instruments.select("symbol").join(requested, "symbol", "left_semi")
    return lookup_join(trades, symbols, ["symbol"], "left_semi")


def find_unknown_tickers(
    ticker_lists: DataFrame, instruments: DataFrame, max_typos: int = MAX_TYPOS
) -> DataFrame:
    """Return requested tickers missing from ``instruments``, suggesting the nearest symbol."""
    symbols = instruments.select("symbol")
    unknown = (
        parse_requested_tickers(ticker_lists)
        .groupBy("ticker")
        .agg(
            count_distinct("connection_id").alias("connection_count"),
            F.min("opened_at").alias("first_requested"),
        )
        .join(symbols, col("ticker") == col("symbol"), "left_anti")
    )
    normalized = translate(
        trim("ticker"), string.ascii_lowercase, string.ascii_uppercase
    )
    unknown = unknown.withColumn("spelling", normalized)
    suggestions = _find_nearest_symbols(
        unknown.select("spelling").distinct(), symbols, max_typos
    )
    return lookup_join(unknown, suggestions, ["spelling"], "left").drop("spelling")


def _find_nearest_symbols(
    spellings: DataFrame, symbols: DataFrame, max_typos: int
) -> DataFrame:
    """Find the closest symbol to each spelling within an edit distance of ``max_typos``.

    Two strings within k edits become equal after deleting at most k characters from each, so an
    equi-join on these deletion variants finds every close pair without a cross join.
    """
    spelling_variants = _hash_deletion_variants(
        _filter_by_length(spellings, symbols, max_typos), max_typos
    )
    symbol_variants = _hash_deletion_variants(
        _filter_by_length(symbols, spellings, max_typos), max_typos
    )
    distance = levenshtein("spelling", "symbol", max_typos)
    return (
        spelling_variants.join(symbol_variants, "remainder")
        .filter(distance >= 0)
        .groupBy("spelling")
        .agg(min_by("symbol", struct(distance, "symbol")).alias("suggestion"))
    )


def _filter_by_length(
    strings: DataFrame, reference: DataFrame, max_edits: int
) -> DataFrame:
    """Drop strings too long to match any in ``reference``. Both inputs have a single column."""
    lengths = reference.select(length(reference.columns[0]).alias("length"))
    return strings.filter(
        length(strings.columns[0]) <= max_subquery(lengths, "length") + max_edits
    )


def _hash_deletion_variants(strings: DataFrame, max_deletions: int) -> DataFrame:
    """Pair each string with the hashes of its variants with up to ``max_deletions`` deletions."""
    (name,) = strings.columns
    variant, position = col("rest"), col("cut")
    shortened = concat(left(variant, position - 1), substr(variant, position + 1))
    strings = strings.withColumns({"rest": col(name), "cut": lit(1)})
    for _ in range(max_deletions):
        # Deletions proceed left to right; a position one past the end deletes nothing.
        strings = strings.withColumn(
            "cut", explode(sequence(position, length(variant) + 1))
        )
        strings = strings.withColumn("rest", shortened)
    return strings.select(name, xxhash64(variant).alias("remainder")).distinct()

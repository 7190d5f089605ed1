"""Pure-Python helpers for computing expected job results row by row."""

import math
from collections import defaultdict
from operator import itemgetter

from tests.support import wire
from tests.support.compare import HOUR, SECOND

TRADE_ORDER = itemgetter("trade_timestamp", "uuid")
SUMMARY_KEY = itemgetter("symbol", "trade_timestamp")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def select_fields(row, *names, **extra_fields):
    return {name: row[name] for name in names} | extra_fields


def is_positive(number):
    return number is not None and 0 < number < math.inf


def trades_by_symbol(dataset, *positive_columns, distinct=False, order=TRADE_ORDER):
    """Return sorted trades grouped by symbol.

    Keep only trades with a non-null symbol and timestamp, and with finite, positive values in
    all `positive_columns`.
    """
    rows = dataset.rows("trades")
    if distinct:
        rows = {row["uuid"]: row for row in rows}.values()
    valid_rows = [
        row
        for row in rows
        if None not in SUMMARY_KEY(row)
        and all(is_positive(row[name]) for name in positive_columns)
    ]
    return group_by(sorted(valid_rows, key=order), itemgetter("symbol"))


def closing_prices(dataset, interval):
    """For each symbol, map the start of each non-empty interval to its last price, in time order."""
    return {
        symbol: {
            row["trade_timestamp"] // interval * interval: row["price"] for row in rows
        }
        for symbol, rows in trades_by_symbol(dataset, "price").items()
    }


def topic_trades(records):
    return [
        trade
        for record in records
        for trade in wire.extract_trades(wire.decode(record["payload"]))
    ]


def summary_row(trades, **extra_fields):
    notionals = [
        t["price"] * t["volume"]
        for t in trades
        if None not in (t["price"], t["volume"])
    ]
    mean = sum(notionals) / len(notionals) if notionals else None
    return select_fields(
        trades[0],
        "symbol",
        "trade_timestamp",
        price_volume_multiply=mean,
        **extra_fields
    )


def summary_groups(dataset):
    return group_by(topic_trades(dataset.rows("topic_records")), SUMMARY_KEY).values()


def expected_changelog(dataset):
    """Return the updates the summary job emits when it reads the topic in hourly micro-batches."""
    batches = group_by(
        dataset.rows("topic_records"), lambda r: r["appended_at"] // HOUR * HOUR
    )
    batch_times, state, expected = [], {}, []
    for hour in sorted(batches):
        max_event_time = max(
            (time for batch in batch_times[:-1] for time in batch), default=None
        )
        groups = group_by(topic_trades(batches[hour]), SUMMARY_KEY)
        for (symbol, time), trades in groups.items():
            if None in (time, max_event_time) or time > max_event_time - 15 * SECOND:
                state.setdefault((symbol, time), []).extend(trades)
                expected.append(summary_row(state[symbol, time], batch_hour=hour))
        batch_times.append([time for _, time in groups if time is not None])
    return expected

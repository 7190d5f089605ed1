"""Test operators that have no SQL equivalent against brute-force reference implementations."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from operator import itemgetter

from tests.support import plain
from tests.support.compare import assert_same_rows, to_rows
from tests.support.datasets import make_df
from tickwright.functions.trade import fingerprint
from tickwright.operators.graph import connected_components
from tickwright.plans import ingest, quality
from tickwright.plans.registry import get_equivalent_sql
from tickwright.schemas import LONG, TRADE_SCHEMA, build_schema


def content(trade):
    values = itemgetter(*TRADE_SCHEMA.names)(trade)
    return repr(
        [value + 0.0 if isinstance(value, float) else value for value in values]
    )


def test_deduplicates_trades_by_content(spark, data):
    expected = [
        min(group, key=itemgetter("ingest_timestamp", "uuid")) | {"copies": len(group)}
        for group in plain.group_by(data.rows("trades"), content).values()
    ]
    deduplicated = to_rows(quality.trade_fingerprint_dedup(spark, data.path))
    assert len({row.pop("fingerprint") for row in deduplicated} - {None}) == len(
        deduplicated
    )
    assert_same_rows(deduplicated, expected)


def test_fingerprint_distinguishes_near_duplicates_but_not_signed_zeros(spark):
    condition_lists = (
        [],
        [None],
        [""],
        ["null"],
        ["1", "2"],
        ["2", "1"],
        ["1,2"],
        ['1","2'],
    )
    trades = [
        {"price": 0.0},
        {"price": -0.0},
        {"price": math.nan},
        {"volume": 0.0},
        {},
        *({"symbol": symbol} for symbol in ("", "null")),
        *({"trade_timestamp": timestamp} for timestamp in (0, 1)),
        *({"trade_conditions": codes} for codes in condition_lists),
    ]
    positive_zero, *others = (
        make_df(spark, trades, TRADE_SCHEMA).select(fingerprint()).collect()
    )
    assert positive_zero == others[0] and len(set(others)) == len(others)


def is_within_edit_distance(left, right, max_edits):
    if max_edits < 0 or abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    offsets = ((1, 1), (1, 0), (0, 1))
    return mismatch is None or any(
        is_within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in offsets
    )


def test_unknown_ticker_report_suggests_closest_symbol(spark, data):
    symbols = sorted(row["symbol"] for row in data.rows("instruments"))
    opened_at = {
        row["connection_id"]: row["opened_at"] for row in data.rows("ticker_lists")
    }
    requests = to_rows(data.sql(get_equivalent_sql(ingest.subscribe_valid_tickers)))
    expected = []
    for ticker, rows in plain.group_by(requests, itemgetter("ticker")).items():
        if ticker not in symbols:
            normalized = re.sub(
                "[a-z]", lambda match: match[0].upper(), ticker.strip(" ")
            )
            candidates = (
                s
                for edits in range(3)
                for s in symbols
                if is_within_edit_distance(normalized, s, edits)
            )
            connections = {row["connection_id"] for row in rows}
            expected.append(
                {
                    "ticker": ticker,
                    "connection_count": len(connections),
                    "first_requested": min(
                        opened_at[connection] for connection in connections
                    ),
                    "suggestion": next(candidates, None),
                }
            )
    assert_same_rows(ingest.unknown_ticker_report(spark, data.path), expected)


def test_connected_components_on_long_chain_and_large_star(spark):
    nodes = random.Random(0).sample(range(400), 400)
    chain, star = nodes[:100], nodes[100:]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star * 2)]
    edges_df = make_df(
        spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=LONG, b=LONG)
    )
    expected = [
        {"node": node, "component": min(group)}
        for group in (chain, star)
        for node in group
    ]
    assert_same_rows(connected_components(edges_df, "a", "b"), expected)


def test_verdict_counts_are_stored(spark, hostile, side_table):
    verdicts = quality.detail_validation_quarantine(spark, hostile.path)
    expected = Counter(row["verdict"] for row in to_rows(verdicts))
    assert (
        len(expected) > 1 and dict(side_table("*/verdict_counts").collect()) == expected
    )

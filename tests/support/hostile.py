"""A small adversarial dataset covering boundary conditions.

All data is synthetic, including the corrupted frames, payloads and lines. Timestamps fall on a
coarse grid, plus or minus a microsecond, so that some land exactly on each threshold.
"""

import json
import math
import random
import uuid

from tests.support import wire
from tests.support.compare import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from tests.support.datasets import write_dataset

# Saturday, 9 March 2024, the day before US daylight saving time starts.
START = 1_709_942_400 * SECOND
LAST_RESEND = START + 121 * HOUR + 30 * MINUTE
REVISION_KINDS = ("correct", "cancel", "Cancel")
EDGE_CASE_NUMBERS = (None, 0.0, -0.0, -3.0, math.nan, math.inf, -math.inf, 1e12)
EDGE_CASE_TIMES = (None, 0, -1, -7 * SECOND, -400 * DAY, 1_709_942 * SECOND)
CONDITIONS = (
    None,
    None,
    None,
    [],
    [None],
    ["1"],
    ["1", "1"],
    ["2", "1"],
    ["3", None],
    [" 1"],
)

# Symbol, asset class, venue, base, quote, time zone, session start minute, end minute (exclusive).
# The last two symbols sort differently by code point and by UTF-16 code unit.
INSTRUMENTS = [
    ("HOT", "crypto", "X", "H", "DLR", "UTC", 0, 1440),
    ("Y:HOT", "crypto", "Y", "H", "DLR", "Asia/Kolkata", 0, 1440),
    ("Y:HOT2", "crypto", "Y", "H", "DLR", "Mars/Olympus", 0, 1440),
    ("AH", "crypto", "X", "A", "H", "+05:00", 0, 1440),
    ("ADLR", "crypto", "X", "A", "DLR", None, 0, 1440),
    ("BA", "crypto", "X", "B", "A", "UTC", None, 1440),
    ("BC", "crypto", "X", "B", "C", "UTC", 60, None),
    ("DLRE", "forex", "F", "DLR", "E", "Europe/London", 0, 1440),
    ("FLAT", "forex", "F", "ISLE", "ROCK", "UTC", 0, 1440),
    ("SELF", "stock", "S", "DLR", "DLR", "America/New_York", 570, 960),
    ("NOBASE", "stock", "S", None, "E", "America/Chicago", 60, 900),
    ("NEVER", "stock", "S", "N", "DLR", "UTC", 0, 1440),
    ("Ａ", "stock", "S", "W", None, "America/New_York", 120, 960),
    ("\U0001f600", "stock", "S", "S", "DLR", "America/New_York", 570, 960),
]
SYMBOLS = [row[0] for row in INSTRUMENTS if row[0] != "NEVER"] + [
    "",
    "hot",
    "HOT ",
    None,
]

MALFORMED_FRAMES = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    '[{"data":[],"type":"trade"}]',
    "{}",
    '{"type":"ping"}',
    '{"type":"error","msg":"slow down"}',
    '{"type":"ping","data":7}',
    '{"type":["ping"]}',
    '{"data":[]}',
    '{"Data":[],"type":"trade"}',
    '{"data":[],"type":5}',
    '{"data":{},"type":"trade"}',
    '{"data":"[]","type":"trade"}',
    '{"data":[[]],"type":"trade"}',
    '{"data":[1],"type":"trade"}',
    '{"data":[{"p":1},{"p":"2"}],"type":"trade"}',
    '{"data":[{"p":"NaN"}],"type":"trade"}',
    '{"data":[{"v":true}],"type":"trade"}',
    '{"data":[{"s":5}],"type":"trade"}',
    '{"data":[{"s":{}}],"type":"trade"}',
    '{"data":[{"c":"1"}],"type":"trade"}',
    '{"data":[{"c":[1]}],"type":"trade"}',
    '{"data":[{"t":1.0}],"type":"trade"}',
    '{"data":[{"t":1e3}],"type":"trade"}',
    '{"data":[{"t":9223372036854775808}],"type":"trade"}',
    '{"data":[{"s":"a\nb"}],"type":"trade"}',
    '{"data":[],"type":"trade"} x',
    '{"data":[],"type":"trade"}]',
    '{"data":[],"type":"trade"},1',
    '{"data":[],"type":"trade"}\n{"data":[{}],"type":"trade"}',
    "{'data':[],'type':'trade'}",
    '{"data":[{"p":1.5',
    '{"data":{"p":"-1.5e2","v":"0","s":"HOT","t":17.9,"c":[null]}}',
    '{"data":[null,{"t":-0.5},{"t":-2.00},{"t":1.7e12},{"t":-1e-3},{"t":1e19},{"t":"1"}],"type":1}',
    '{"data":[{"p":" 1"},{"p":"01"},{"p":"1."},{"v":"1\\n"},{"v":"1d"},{"v":"2E+1"}],"type":"x"}',
]
EDGE_CASE_FRAMES = [
    '{"data":null,"type":null}',
    '{"data":[],"type":"ping"}',
    '{"data":[null,{}],"type":"trade"}',
    '\r\n{ "type" : "news",\n"data":[{"P":"x","p":1e2,"v":-0.0,"more":{"t":1.5}}],"a.b":[1]}\n',
    '{"d\\u0061ta":[{"s":"\\u6708\\n\\"\\ud83d\\ude00","c":[null,""],"t":-1}],"type":""}',
    '{"data":[{"t":9223372036854775807,"p":0.1234567890123456789}],"type":"trade"}',
    '{"data":[{"t":-9223372036854775808,"v":12345678901234567890}],"type":"trade"}',
    '{"data":[{"s":"HOT","p":1,"v":2,"t":-62135596800000}],"type":"trade"}',
    '{"data":[{"s":"HOT","p":1,"v":2,"t":5}],"type":"trade","x":1,"x":2}',
    '{"data":[{"s":"HOT","p":3,"v":2,"t":6,"z":{"a":1,"a":1},"s":"HOT"}],"type":"a","type":"a"}',
]
TICKER_LISTS = [
    "['HOT', \"AH\", 'HOT', 'BA' ,'\U0001f600',]",
    " [ 'hot' ,'HOT ','', 'HTO', 'Y:HOT3', 'nobas', 'ADLR', 'a,b]', '\U0001f600\U0001f601' ] ",
    "[" + "'HOT'," * 5000 + "'" + "LONG" * 500 + "']",
    '["HOT","DLRE","FLAT","ZZZZZZ","äh"]',
    "[]",
    "[ ]",
    "[,]",
    "['HOT',,]",
    "['HOT' 'AH']",
    "['HOT\"]",
    "['HO\\T']",
    "['HOT']\n",
    "['HOT',\t'AH']",
    "HOT,AH",
    "",
    None,
]
PROPS = [
    '{"k": 3}',
    '{"k":2.5e0}',
    '{"k":3,"z":1,"z":1}',
    '{"k":"4"}',
    '{"K":1}',
    '{"a":{"k":1}}',
    '{"k":1} x',
    "[1]",
    None,
]
# A valid archive line, and the variants substituted into each of its fields one at a time.
VALID_LINE = ("2024-03-01T09:30:00.250-05:00", "hot", "10", "2.50", "1")
FIELD_VARIANTS = (
    (
        "2024-02-29T23:59:59.999Z",
        '"1500-03-01T00:00:00.000+14:00"',
        "2023-02-29T09:30:00.250Z",
        "2024-03-01T24:00:00.000Z",
        "2024-03-01T09:30:60.000Z",
        "2024-03-01T09:30:00.250",
        "2024-03-01T09:30:00Z",
        "2024-03-01 09:30:00.250Z",
        " 2024-03-01T09:30:00.250Z",
        "2024-03-01T09:30:00.250+25:00",
    ),
    (
        "  äh ",
        '"a,""b"',
        "",
        "  ",
        '""',
        "\t",
        'h"t',
        '"hot',
        '"hot" ',
        '"a\nb"',
        "a,b",
    ),
    ("0", "007.50", '"3"', "", "-1", "1.", ".5", "1e3", " 1", "NaN", "١", "1\n"),
    ("0", "0.000", "0.001", "", "+2", "2d"),
    ("", '""', '"1,2"', '" 1,,1,"', "1,2"),
)


class _DataGenerator(random.Random):
    def sometimes(self, default, alternatives, share=0.04):
        return self.choice(alternatives) if self.random() < share else default

    def uuid(self):
        return str(uuid.UUID(int=self.getrandbits(128), version=4))

    def symbol(self):
        return "HOT" if self.random() < 1 / 3 else self.choice(SYMBOLS)

    def time(self):
        hour = self.choice([*range(20, 40), 97, 110, 120, 121])
        minute = self.choice((0, 0, 1, 5, 16, 30, 59))
        second = self.choice((0, 0, 1, 15, 30, 45))
        return (
            START
            + hour * HOUR
            + minute * MINUTE
            + second * SECOND
            + self.sometimes(0, (1, -1))
        )

    def trade(self):
        symbol, time = self.symbol(), self.time()
        trend = 10 + round(math.sin(time // HOUR * len(symbol or "")), 1)
        price = (
            7.0
            if symbol == "FLAT"
            else trend + self.choice((0, 0, 0.01, 0.02, 0.05, 0.4))
        )
        delay = self.choice(
            (0, 0, SECOND, 15 * SECOND, -15 * SECOND, -MINUTE, 10 * MINUTE)
        )
        return {
            "uuid": self.uuid(),
            "trade_conditions": self.choice(CONDITIONS),
            "price": self.sometimes(price, EDGE_CASE_NUMBERS[:-1]),
            "symbol": symbol,
            "trade_timestamp": self.sometimes(time, EDGE_CASE_TIMES),
            "volume": self.sometimes(
                self.choice((0.1, 0.1, 0.2, 0.3, 2.0)), EDGE_CASE_NUMBERS
            ),
            "ingest_timestamp": time + delay,
        }

    def envelope(self):
        elements = []
        for _ in range(self.randrange(1, 6)):
            _, c, p, s, t, v, _ = self.trade().values()
            p, v = (None if x is None or not math.isfinite(x) else x for x in (p, v))
            elements.append(
                {"c": c, "p": p, "s": s, "t": t and t // MILLISECOND, "v": v}
            )
        return {"data": elements, "type": "trade"}


def _make_trades(gen):
    rows = [gen.trade() for _ in range(4000)]
    for row in gen.sample(rows, 300):
        delay = gen.choice((0, 5 * MINUTE, 10 * MINUTE, 10 * MINUTE + 1, 2 * DAY))
        for resend in range(1, gen.randrange(2, 4)):
            arrival = min(row["ingest_timestamp"] + resend * delay, LAST_RESEND)
            rows.append({**row, "uuid": gen.uuid(), "ingest_timestamp": arrival})
    null_trade = {"uuid": gen.uuid(), "ingest_timestamp": START + DAY}
    rows += gen.sample(rows, 200) + rows[:1] * 500 + [null_trade]
    return gen.sample(rows, len(rows))


def _make_tape(gen, trades):
    rows = []
    for trade_ref, trade in enumerate(gen.sample(trades, 400)):
        for revision in gen.choice(([0], [0], [0, 0], [0, 1], [1], [0, 1, 2], [1, 1])):
            time = trade.get("trade_timestamp")
            time_offset = gen.choice(
                (0, 0, 999, SECOND, -SECOND, SECOND + 1, -SECOND - 1)
            )
            rows.append(
                {
                    "report_id": len(rows),
                    "trade_ref": (trade_ref - 100) * 1_000_000,
                    "revision": revision,
                    "report_kind": gen.choice(REVISION_KINDS) if revision else "new",
                    "symbol": trade.get("symbol"),
                    "executed_at": None if time is None else time + time_offset,
                    "price": gen.sometimes(trade.get("price"), (None, 99.0)),
                    "quantity": trade.get("volume"),
                    "reported_at": START + gen.randrange(3) * DAY - gen.randrange(2),
                }
            )
    return rows


def _make_payloads(gen):
    valid_payload = wire.encode(gen.envelope())
    element = wire.encode(
        {"data": [{**wire.NULL_TRADE, "s": "HOT", "p": 2.0}], "type": None}
    )[2:-2]
    sized_block = wire.varint(-2) + wire.varint(2 * len(element)) + 2 * element
    blocks = wire.varint(1) + element + sized_block
    boundary_trades = [
        {**wire.NULL_TRADE, "t": t} for t in (2**63 - 1, -(2**63), -62_135_596_800_000)
    ]
    return [
        *(wire.encode(gen.envelope()) for _ in range(300)),
        *(valid_payload[:length] for length in range(0, len(valid_payload), 7)),
        *[valid_payload] * 20,
        valid_payload + b"trailing",
        None,
        b"plain text",
        b"\x00\x00",
        b"\x02\x00\x00",
        b"\x82\x00\x00\x80\x00",
        b"\x04\x00",
        b"\x00\x02\x01",
        b"\x00\x02\x02\xff",
        b"\x02" + wire.varint(2**40),
        b"\x02" + blocks + b"\x00\x00",
        wire.encode(
            {"data": [None, wire.NULL_TRADE, *boundary_trades], "type": "news"}
        ),
    ]


def _make_topic_records(gen):
    payloads = _make_payloads(gen)
    offsets = {0: 999_900, 1: 2**33, 7: 0}
    rows = []
    for i, payload in enumerate(gen.sample(payloads, len(payloads))):
        partition = gen.choice((0, 0, 1, 7) if i < 100 else (0, 0, 1))
        offsets[partition] += gen.sometimes(1, (2, 5_000_000))
        appended_at = START + i // 2 * 90 * SECOND - gen.sometimes(0, (10 * MINUTE,))
        rows.append(
            {
                "partition_id": partition,
                "record_offset": offsets[partition],
                "payload": payload,
                "appended_at": appended_at,
            }
        )
    return rows


def _make_misdated_records(gen):
    rows = [
        {"appended_at": START, "payload": payload}
        for payload in _make_payloads(gen)[-12:]
    ]
    for i in range(240):
        arrival = START + i * MINUTE
        message = gen.envelope()
        for trade in message["data"]:
            clock_skew = gen.choice(
                (0, 0, 15 * SECOND, 15 * SECOND + MILLISECOND, 400 * DAY, HOUR)
            )
            delay = gen.sometimes(0, (HOUR, 61 * MINUTE, 2 * HOUR), share=0.4)
            trade["t"] = gen.sometimes(
                (arrival + clock_skew - delay) // MILLISECOND, (None, arrival)
            )
        rows.append({"appended_at": arrival, "payload": wire.encode(message)})
    return [
        {"partition_id": i % 2, "record_offset": i, **row} for i, row in enumerate(rows)
    ]


def _make_feed_messages(gen):
    payloads = (
        [json.dumps(gen.envelope()) for _ in range(250)]
        + MALFORMED_FRAMES
        + EDGE_CASE_FRAMES
    )
    rows = []
    for payload in payloads:
        connection_id = gen.choice((0, 0, 0, 1, 2, 3, 6, 99))
        frame = {"connection_id": connection_id, "received_at": gen.time()}
        for _ in range(gen.sometimes(1, (2,), share=0.1)):
            rows.append({**frame, "message_id": len(rows), "payload": payload})
    return rows


def _make_lookups(gen):
    def make_result(symbol):
        return {
            "symbol": symbol,
            "description": gen.choice(("old", "old", "old", "Old", None)),
        }

    rows = []
    for lookup_id in range(400):
        ticker = gen.symbol() or ""
        results = [
            make_result(gen.symbol()),
            gen.sometimes(make_result(ticker), (None,), share=0.2),
        ]
        rows.append(
            {
                "lookup_id": lookup_id,
                "connection_id": gen.randrange(5),
                "ticker": ticker,
                "looked_up_at": START + gen.randrange(12) * 5 * HOUR + gen.randrange(2),
                "results": gen.sometimes(results, (None, []), share=0.1),
            }
        )
    return rows


def _make_summary_log(gen):
    rows = [
        {
            "uuid": gen.uuid(),
            "symbol": gen.symbol(),
            "trade_timestamp": gen.choice(
                (START, START + 1, START + DAY, *EDGE_CASE_TIMES)
            ),
            "price_volume_multiply": gen.sometimes(
                gen.random(), EDGE_CASE_NUMBERS, share=0.3
            ),
            "ingest_timestamp": START + gen.randrange(3) * DAY - gen.randrange(2),
        }
        for _ in range(400)
    ]
    return rows + rows[:40]


def _make_archive_lines():
    lines = [None, "", " ", "time,ticker,size,price,flags", ",".join(VALID_LINE[:4])]
    for i, variants in enumerate(FIELD_VARIANTS):
        lines += [
            ",".join((*VALID_LINE[:i], variant, *VALID_LINE[i + 1 :]))
            for variant in variants
        ]
    return [
        {"line_id": i, "file_name": "made-up.csv", "line_text": line}
        for i, line in enumerate(lines * 2)
    ]


def write_adversarial_dataset(folder, like, seed=1):
    gen = _DataGenerator(seed)
    trades = _make_trades(gen)
    codes = [
        ("1", "regular", True, True),
        ("2", None, False, True),
        ("3", "test", False, False),
    ]
    instrument_columns = [
        name for name in like.schema("instruments").names if name != "description"
    ]
    tables = {
        "trades": trades,
        "tape_reports": _make_tape(gen, trades),
        "topic_records": _make_topic_records(gen),
        "feed_messages": _make_feed_messages(gen),
        "symbol_lookups": _make_lookups(gen),
        "summary_log": _make_summary_log(gen),
        "archive_lines": _make_archive_lines(),
        "instruments": [dict(zip(instrument_columns, row)) for row in INSTRUMENTS],
        "condition_codes": [
            dict(zip(like.schema("condition_codes").names, row)) for row in codes
        ],
        "ticker_lists": [
            {"connection_id": i, "opened_at": START - i, "tickers": tickers}
            for i, tickers in enumerate(TICKER_LISTS)
        ],
        "events": [
            {
                "event_id": 1,
                "ts": trade.get("trade_timestamp"),
                "event_type": trade.get("symbol"),
                "value": trade.get("price"),
                "props": gen.choice(PROPS),
            }
            for trade in trades[:600]
        ],
        "misdated_records": _make_misdated_records(gen),
    }
    return write_dataset(folder, tables, like)

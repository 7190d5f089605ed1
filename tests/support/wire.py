"""Reference JSON parser and Avro codec for the envelope, independent of the library."""

import io
import json
import struct

from tests.support.compare import MILLISECOND

NULL_TRADE = dict.fromkeys("cpstv")


def varint(number):
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded += bytes([low_bits + 128])
    return encoded + bytes([zigzag])


def encode(message):
    def encode_nullable(value, encoder):
        return varint(0) if value is None else varint(1) + encoder(value)

    def encode_array(items, encoder):
        block = varint(len(items)) + b"".join(
            encode_nullable(item, encoder) for item in items
        )
        return block + varint(0) if items else block

    def encode_string(value):
        return varint(len(value.encode())) + value.encode()

    def encode_trade(fields):
        return (
            encode_nullable(
                fields["c"], lambda codes: encode_array(codes, encode_string)
            )
            + encode_nullable(fields["p"], struct.Struct("<d").pack)
            + encode_nullable(fields["s"], encode_string)
            + encode_nullable(fields["t"], varint)
            + encode_nullable(fields["v"], struct.Struct("<d").pack)
        )

    return encode_nullable(
        message["data"], lambda trades: encode_array(trades, encode_trade)
    ) + encode_nullable(message["type"], encode_string)


def decode(payload):
    """Decode an Avro envelope, ignoring trailing bytes. Return None if it is malformed."""
    stream = io.BytesIO(payload or b"")

    def read_bytes(size):
        data = stream.read(size)
        if len(data) != size:
            raise ValueError
        return data

    def read_long():
        zigzag = 0
        for byte_index in range(10):
            has_more, low_bits = divmod(read_bytes(1)[0], 128)
            zigzag += low_bits * 128**byte_index
            if not has_more and zigzag < 2**64:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError

    def read_nullable(reader):
        return {0: lambda: None, 1: reader}[read_long()]()

    def read_array(reader):
        items = []
        while count := read_long():
            if count < 0:
                read_long()
            items.extend(read_nullable(reader) for _ in range(abs(count)))
        return items

    def read_string():
        return read_bytes(read_long()).decode()

    def read_double():
        return struct.unpack("<d", read_bytes(8))[0]

    def read_trade():
        readers = (
            lambda: read_array(read_string),
            read_double,
            read_string,
            read_long,
            read_double,
        )
        return {name: read_nullable(reader) for name, reader in zip("cpstv", readers)}

    try:
        return {
            "data": read_nullable(lambda: read_array(read_trade)),
            "type": read_nullable(read_string),
        }
    except (ValueError, KeyError, OverflowError):
        return None


def _reject_constant(constant):
    raise ValueError(constant)


def _is_null_or_type(value, *types):
    return value is None or type(value) in types


def trade_matches_schema(trade):
    return (
        _is_null_or_type(trade["c"], list)
        and all(_is_null_or_type(code, str) for code in trade["c"] or [])
        and _is_null_or_type(trade["p"], int, float)
        and _is_null_or_type(trade["v"], int, float)
        and _is_null_or_type(trade["s"], str)
        and _is_null_or_type(trade["t"], int)
        and -(2**63) <= (trade["t"] or 0) < 2**63
    )


def parse_frame(text):
    """Parse a JSON frame into an envelope. Return None if the frame is invalid."""
    try:
        frame = json.loads(text or "", parse_constant=_reject_constant)
    except ValueError:
        return None
    if type(frame) is not dict or not {"data", "type"} <= frame.keys():
        return None
    data = frame["data"]
    if not (
        _is_null_or_type(frame["type"], str)
        and _is_null_or_type(data, list)
        and all(_is_null_or_type(e, dict) for e in data or [])
    ):
        return None
    data = data and [
        None if e is None else {key: e.get(key) for key in "cpstv"} for e in data
    ]
    if not all(trade_matches_schema(trade) for trade in data or [] if trade):
        return None
    return {"data": data, "type": frame["type"]}


def extract_trades(message):
    """Flatten an envelope into detail rows, without uuid or ingest_timestamp."""
    rows = []
    for trade in (message or {}).get("data") or []:
        conditions, price, symbol, epoch_ms, volume = (trade or NULL_TRADE).values()
        is_valid_timestamp = (
            epoch_ms is not None
            and -62_135_596_800_000 <= epoch_ms < 253_402_300_800_000
        )
        rows.append(
            {
                "trade_conditions": conditions,
                "price": None if price is None else float(price),
                "symbol": symbol,
                "trade_timestamp": (
                    epoch_ms * MILLISECOND if is_valid_timestamp else None
                ),
                "volume": None if volume is None else float(volume),
            }
        )
    return rows

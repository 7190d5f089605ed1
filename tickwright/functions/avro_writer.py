"""Encodes Arrow columns as bare Avro datums, for sessions without Spark's Avro package.

Each function turns a whole column into a column of bytes, in the shortest encoding.
"""

from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Avro encodings of 0 and 1, which also index the null and non-null branches of a union.
_ZERO, _ONE = b"\x00", b"\x02"


def encode(values: pa.Array, schema: Any) -> pa.Array:
    """Encode each value as a datum. Nulls give undefined output unless the schema is nullable."""
    match schema:
        case ["null", inner]:
            return pc.if_else(
                values.is_valid(), _concat(_ONE, encode(values, inner)), _ZERO
            )
        case {"type": "record", "fields": fields}:
            return _concat(
                *(encode(values.field(f["name"]), f["type"]) for f in fields)
            )
        case {"type": "array", "items": items}:
            return _encode_arrays(
                _fill_nulls(values.value_lengths()), encode(values.flatten(), items)
            )
        case "string":
            return _concat(
                _encode_longs(_fill_nulls(pc.binary_length(values))),
                values.cast(pa.binary()),
            )
        case "long":
            return _encode_longs(_fill_nulls(values))
        case "double":
            return _encode_doubles(_fill_nulls(values))
    raise ValueError(f"cannot encode the Avro type {schema!r}")


def _fill_nulls(values: pa.Array) -> np.ndarray:
    return values.fill_null(0).to_numpy()


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _encode_longs(values: np.ndarray) -> pa.Array:
    """Encode as zigzag varints: seven bits per byte, low bits first, plus a continuation bit."""
    signed = values.astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    varint_bytes = shifted.astype(np.uint8) | (shifted > 0x7F).view(np.uint8) << 7
    used_mask = (shifted > 0) | (shifts == 0)
    return _build_binary_array(varint_bytes[used_mask], used_mask.sum(axis=1))


def _encode_doubles(values: np.ndarray) -> pa.Array:
    # Canonicalize NaNs so that equal messages encode to identical bytes.
    canonical = np.where(np.isnan(values), np.nan, values).astype("<f8")
    return _build_binary_array(canonical, np.full(len(values), canonical.itemsize))


def _encode_arrays(counts: np.ndarray, items: pa.Array) -> pa.Array:
    """Encode each array as a single block followed by the empty terminator block."""
    contents = pc.binary_join(pa.ListArray.from_arrays(_offsets(counts), items), b"")
    return pc.if_else(
        counts > 0, _concat(_encode_longs(counts), contents, _ZERO), _ZERO
    )

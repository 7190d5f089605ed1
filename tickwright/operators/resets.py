"""Exact parallel scans for recurrences whose state is reset by events.

Whether a row is an event, such as a completed bar or a price alert, depends on every preceding row,
but a high-volume symbol is too large for one task. Because the state after an event depends only on
that row, the symbol's slices can be processed in three steps:

1. In parallel, compute each slice's last event for every candidate first event. The slice's
   preview holds the candidate rows and the rows from the earliest such last event onwards.
2. Per symbol, propagate state through the previews to get each slice's actual initial state.
3. In parallel, scan each slice from its initial state.

Python loops once per event. The rows in between are searched with vectorised operations.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickwright.operators.ordered import SLICE_COLUMN, SlicedSeries
from tickwright.operators.scan import Batches, scan_groups, split_by_key, with_columns
from tickwright.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_schema

_PROGRESS_SCHEMA = build_schema(events=LONG, state=DOUBLE)
_INITIAL_STATE_SCHEMA = build_schema(
    symbol=STRING, slice_no=INT, limit=DOUBLE, events=LONG, state=DOUBLE
)
# If the first event is at index ``place``, the slice has ``count`` events, ending at index ``last``.
_PREVIEW_SCHEMA = build_schema(
    _INITIAL_STATE_SCHEMA, place=LONG, value=DOUBLE, count=LONG, last=LONG
)
_CARRY_IN_SCHEMA = build_schema(symbol=STRING, slice_no=INT, inherited=_PROGRESS_SCHEMA)


class ResetRule(NamedTuple):
    """A recurrence over a single numeric column.

    ``advance(state, values, limit)`` returns the state at each value and whether that value is an
    event, assuming no earlier event. ``reset(value)`` returns the state after an event.
    ``candidates(values, limit)`` returns the indices that could be a slice's first event, for any
    initial state. ``accumulates`` is true if values between events change the state. Such a rule
    must be monotonic: a later event never leads to an earlier next event.
    """

    column: str
    advance: Callable[[float, np.ndarray, float], tuple[np.ndarray, np.ndarray]]
    reset: Callable[[float], float]
    candidates: Callable[[np.ndarray, float], np.ndarray]
    accumulates: bool


class SegmentOutput(NamedTuple):
    """Per-segment output: input columns, ``describe(batch, firsts, lasts)`` and output schema."""

    columns: Sequence[str]
    describe: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.RecordBatch]
    schema: StructType


def scan_with_resets(
    series: SlicedSeries, rule: ResetRule, output: SegmentOutput
) -> DataFrame:
    """Return one row per segment, a run of rows ending at an event or a slice or batch boundary.

    The series must be keyed by symbol, and its rows must include the symbol's ``limit`` and initial
    ``events`` and ``state``. Each result row has the columns of ``output.schema``, the number of
    preceding ``events``, and the ``state`` and ``is_event`` flag of the segment's last row.
    ``step_no`` increases monotonically within a symbol.
    """
    df = series.rows
    if series.is_sliced:
        preview_fn = partial(_preview_slice, rule=rule)
        propagate_fn = partial(_propagate_slice_state, rule=rule)
        previews = series.divided().scan(
            preview_fn, [*_INITIAL_STATE_SCHEMA.names, rule.column], _PREVIEW_SCHEMA
        )
        carry_in = scan_groups(
            previews,
            ["symbol"],
            [SLICE_COLUMN, "place"],
            propagate_fn,
            _CARRY_IN_SCHEMA,
        )
        initial_state = {
            name: coalesce(f"inherited.{name}", name) for name in _PROGRESS_SCHEMA.names
        }
        df = series.inherit(carry_in).withColumns(initial_state)
    schema = build_schema(
        output.schema, _PROGRESS_SCHEMA, is_event=BOOLEAN, step_no=LONG
    )
    input_cols = [*output.columns, *_PROGRESS_SCHEMA.names, "limit", rule.column]
    scan_fn = partial(_scan_segments, rule=rule, describe=output.describe)
    return series.with_rows(df).scan(scan_fn, input_cols, schema)


def compute_slice_preview(
    rule: ResetRule, values: np.ndarray, limit: float
) -> dict[str, np.ndarray]:
    """Compute the preview columns ``place``, ``value``, ``count`` and ``last`` for one slice."""
    finder = _EventFinder(rule, values, limit)
    candidates = rule.candidates(values, limit)
    counts, last_events = np.array(finder.endings(candidates.tolist())).T
    tail_indices = (
        np.arange(last_events.min(), len(values)) if rule.accumulates else last_events
    )
    indices = np.union1d(candidates, tail_indices)
    outcomes = np.zeros((2, len(indices)), np.int64)
    outcomes[:, np.searchsorted(indices, candidates)] = counts, last_events
    return {
        "place": indices,
        "value": values[indices],
        "count": outcomes[0],
        "last": outcomes[1],
    }


class _EventFinder(NamedTuple):
    """Finds event indices in ``values``. An index of ``len(values)`` means no event was found."""

    rule: ResetRule
    values: np.ndarray
    limit: float

    def first(self, start: int, state: float) -> tuple[int, float]:
        """Return the first event's index and state, searching from ``start`` in doubling chunks."""
        chunk_size = 64
        while start < len(self.values):
            chunk = self.values[start : start + chunk_size]
            states, event_mask = self.rule.advance(state, chunk, self.limit)
            if event_mask[offset := int(event_mask.argmax())]:
                return start + offset, states[offset]
            start = start + chunk_size
            state = states[-1]
            chunk_size = 2 * chunk_size
        return len(self.values), state

    def after(self, event: int) -> tuple[int, float]:
        return self.first(event + 1, self.rule.reset(self.values[event]))

    def successors(self, events: list[int]) -> list[int]:
        """Return the index of the next event after each of ``events``.

        For monotonic rules, if both ends of a range share a successor, so does the whole range.
        """
        if not self.rule.accumulates or len(events) <= 4:
            return [self.after(event)[0] for event in events]
        if (next_event := self.after(events[0])[0]) == self.after(events[-1])[0]:
            return [next_event] * len(events)
        mid = len(events) // 2
        return self.successors(events[:mid]) + self.successors(events[mid:])

    def endings(self, candidates: list[int]) -> list[tuple[int, int]]:
        """Return the event count and last event index for each candidate first event.

        Results are memoised because scans from different candidates quickly reach a common event.
        """
        cache: dict[int, tuple[int, int]] = {}
        for candidate, index in zip(candidates, self.successors(candidates)):
            path = [candidate]
            while index < len(self.values) and index not in cache:
                path.append(index)
                index, _ = self.after(index)
            count, last_event = cache.get(index, (0, path[-1]))
            for increment, event in enumerate(reversed(path), start=1):
                cache[event] = count + increment, last_event
        return [cache[candidate] for candidate in candidates]


def _preview_slice(batches: Batches, rule: ResetRule) -> Batches:
    chunks = []
    for batch in batches:
        chunks.append(batch[rule.column].to_numpy().copy())
    preview = compute_slice_preview(
        rule, np.concatenate(chunks), batch["limit"][0].as_py()
    )
    yield with_columns(
        batch.select(_INITIAL_STATE_SCHEMA.names).take(0 * preview["place"]), **preview
    )


def _propagate_slice_state(batches: Batches, rule: ResetRule) -> Batches:
    carry_in_rows = []
    chunks = (
        chunk
        for batch in batches
        for chunk in split_by_key(batch, ["symbol", SLICE_COLUMN])
    )
    for slice_index, (key, group) in enumerate(
        groupby(chunks, key=lambda chunk: chunk[0])
    ):
        preview = pa.Table.from_batches(batch for _, batch in group)
        if slice_index == 0:
            event_count = preview["events"][0].as_py()
            state = preview["state"][0].as_py()
        else:
            carry_in_rows.append((*key, (event_count, state)))
        finder = _EventFinder(
            rule, preview["value"].to_numpy(), preview["limit"][0].as_py()
        )
        index, state = finder.first(0, state)
        if index < len(preview):
            event_count += preview["count"][index].as_py()
            _, state = finder.after(
                preview["place"].index(preview["last"][index]).as_py()
            )
    row_type = pa.struct(to_arrow_schema(_CARRY_IN_SCHEMA))
    yield pa.RecordBatch.from_struct_array(pa.array(carry_in_rows, row_type))


def _scan_segments(batches: Batches, rule: ResetRule, describe: Callable) -> Batches:
    step_no = None
    for batch in batches:
        if step_no is None:
            event_count, state, limit = (
                batch[name][0].as_py() for name in ("events", "state", "limit")
            )
            step_no = (
                batch[SLICE_COLUMN][0].as_py() << 40
                if SLICE_COLUMN in batch.column_names
                else 0
            )
        finder = _EventFinder(rule, batch[rule.column].to_numpy(), limit)
        boundaries = [finder.first(0, state)]
        while boundaries[-1][0] < len(batch):
            boundaries.append(finder.after(boundaries[-1][0]))
        ends, states = map(np.array, zip(*boundaries))
        starts = np.append(0, ends[:-1] + 1)
        segment_count = np.count_nonzero(starts < len(batch))
        yield with_columns(
            describe(
                batch,
                starts[:segment_count],
                np.minimum(ends[:segment_count], len(batch) - 1),
            ),
            events=event_count + np.arange(segment_count),
            state=states[:segment_count],
            is_event=ends[:segment_count] < len(batch),
            step_no=step_no + starts[:segment_count],
        )
        event_count = event_count + len(boundaries) - 1
        state = states[-1]
        step_no = step_no + len(batch)

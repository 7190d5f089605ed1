"""Chat transcript formatting with round-trip validation, using only built-in Spark functions.

    transcript = (turn_start role role_end text turn_end)*

Each turn is rendered, parsed back and compared with its source. On a mismatch, the escape level is
raised until the turn round-trips, so text cannot inject a turn or a control string. Escaping
inserts a backslash after a control string's first character: ``<\\/s>``.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    floor,
    get,
    inline,
    lit,
    octet_length,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

VERBATIM, CONTROLS_ESCAPED, OPENERS_ESCAPED = ESCAPE_LEVELS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, plus reserved strings that a tokenizer would treat as special tokens."""

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self._controls):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    @property
    def _control(self) -> str:
        """Regex for any control string. A first-character lookahead skips plain text quickly."""
        longest_first = map(re.escape, sorted(self._controls, key=len, reverse=True))
        return f"(?={self._opener})(?:{'|'.join(longest_first)})"

    @property
    def _opener(self) -> str:
        return f"[{''.join(sorted({re.escape(control[0]) for control in self._controls}))}]"

    def escape(self, text: Column, level: int) -> Column:
        """Escape text. The highest level is always reversible, even for text that looks escaped."""
        if level == VERBATIM:
            return text
        lookahead = {CONTROLS_ESCAPED: f"(?={self._control})", OPENERS_ESCAPED: ""}[
            level
        ]
        return regexp_replace(text, f"{lookahead}({self._opener})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._opener})\\", "$1")

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from an already escaped role and text."""
        turn_start, role_end, turn_end = map(lit, self._controls[:3])
        return concat(turn_start, role, role_end, text, turn_end)

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into an array of (``role``, ``text``) turns, or null if malformed."""

        def parse_turns(segments: Column) -> Column:
            num_turns = floor(size(segments) / 3).cast("int")
            delimiters = array_join(
                regexp_extract_all(transcript, lit(self._control), 0), ""
            )
            in_order = delimiters == repeat(lit("".join(self._controls[:3])), num_turns)
            text_outside_turns = F.filter(
                segments, lambda segment, i: (i % 3 == 0) & (segment != "")
            )
            turns = transform(
                F.slice(segments, 1, num_turns),
                lambda _, i: _turn_struct(
                    *(self.unescape(get(segments, 3 * i + n)) for n in (1, 2))
                ),
            )
            return when(in_order & (size(text_outside_turns) == 0), turns)

        return _evaluate_once(split(transcript, self._control), parse_turns)

    def masked_text(self, transcript: Column, spans: Column) -> Column:
        """Concatenate the unescaped text of all loss mask spans, without a separator."""

        def extract_spans(encoded: Column) -> Column:
            parts = transform(
                spans, lambda span: encoded.substr(span.start + 1, span.length)
            )
            return array_join(
                transform(parts, lambda p: self.unescape(p.cast("string"))), ""
            )

        return _evaluate_once(transcript.cast("binary"), extract_spans)


def render_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``turn`` and the ``rendered`` text at the lowest safe ``escape_level``.

    A null ``role`` or ``text`` is treated as empty. ``source_hash`` identifies the role and text,
    and ``loss_bytes`` is the length of the escaped text if the model is trained on it. No shuffle
    is required.
    """
    filled_cols = [
        coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")
    ]
    role, text = col("role"), col("text")

    def try_render(level: int) -> Column:
        body = template.escape(text, level)
        rendered = template.render(template.escape(role, level), body)
        result = struct(
            rendered.alias("rendered"),
            lit(level).alias("escape_level"),
            when(role == template.trained_role, octet_length(body)).alias("loss_bytes"),
        )
        return when(template.parse(rendered) == array(_turn_struct(role, text)), result)

    error = raise_error(
        "the chat template's control strings overlap, so it cannot be parsed"
    )
    # Use a generator so that the render attempts are evaluated once rather than once per field.
    first_valid = inline(array(coalesce(*map(try_render, ESCAPE_LEVELS), error)))
    source_df = turns_df.select("conv_id", "turn", *filled_cols)
    source_hash = _turn_struct(role, sha2(text, 256)).alias("source_hash")
    return source_df.select("conv_id", "turn", source_hash, first_valid)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Build the ``formatted`` transcript, ``loss_spans`` and ``n_escaped`` count per ``conv_id``.

    Each span is the zero-based ``start`` and ``length``, in UTF-8 bytes, of text to train on. Every
    row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role
    and text hash. Rows with a null ``conv_id`` form one conversation, and other columns are
    ignored. The final transcript is parsed again, and any mismatch with the source fails the job.

    A transcript is a single value, so a single task builds it. For unbounded logs,
    ``turns_per_part`` splits them by turn number into one row per ``part``, which is otherwise 0.
    """
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    rendered_df = render_turns(turns_df, template).withColumn("part", part)
    part_window = Window.partitionBy("conv_id", "part")
    ordered_window = part_window.orderBy(asc_nulls_last("turn"), "source_hash")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = rendered_df.withColumn(
        "end", F.sum(octet_length("rendered")).over(running_window)
    )

    start = col("end") - len(template.turn_end.encode()) - col("loss_bytes")
    span = struct(start.cast("int").alias("start"), col("loss_bytes").alias("length"))
    conversations_df = offsets_df.groupBy("conv_id", "part").agg(
        array_sort(collect_list(struct("end", "rendered", "source_hash"))).alias(
            "turns"
        ),
        array_sort(collect_list(when(col("loss_bytes") >= 0, span))).alias(
            "loss_spans"
        ),
        count_if(col("escape_level") > VERBATIM).alias("n_escaped"),
    )

    def validate_round_trip(transcript: Column) -> Column:
        parsed = template.parse(transcript)
        hashes = transform(
            parsed, lambda turn: _turn_struct(turn.role, sha2(turn.text, 256))
        )
        error = raise_error("a transcript does not parse back into its turns")
        return when(hashes == col("turns.source_hash"), transcript).otherwise(error)

    formatted = _evaluate_once(
        array_join("turns.rendered", ""), validate_round_trip
    ).alias("formatted")
    return conversations_df.select(
        "conv_id", "part", formatted, "loss_spans", "n_escaped"
    )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate a value once and pass it to ``func``, so lambdas do not recompute it per element."""
    return transform(array(value), func)[0]

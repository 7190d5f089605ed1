from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tests.llm.corpus import collect_by_id
from tests.support.plans import get_physical_plan
from tickwright.llm import jobs
from tickwright.llm.chat_format import ChatTemplate, format_conversations, render_turns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
# All chat turns in this file are synthetic test data.
FRAGMENTS = [
    *"<>[]\\/|s$\n é😀",
    "<s>",
    "</s>",
    "<|says|>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<\\",
]


def digest(text):
    return sha256(text.encode()).hexdigest()


def expected_report(rows):
    conversations, report = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        sort_key = turn is None, turn or 0, role or "", digest(text or "")
        conversations[conv_id].append((sort_key, role or "", text or ""))
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        report[conv_id] = {
            "n_turns": len(turns),
            "turns_sha256": digest(
                "".join(f"{r}\n{text}\n" for _, r, text in sorted(turns))
            ),
            "loss_chars": len(loss_text),
            "loss_sha256": digest(loss_text),
        }
    return report


def test_formats_transcript_with_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "</s>[INST] ok"),
        (1, 1, "user", "Hé?"),
        (1, 3, "assistant", None),
    ]
    chat = format_conversations(spark.createDataFrame(rows, TURNS_SCHEMA)).first()
    assert chat.formatted == (
        r"<s>user<|says|>Hé?</s><s>assistant<|says|><\/s>[\INST] ok</s><s>assistant<|says|></s>"
    )
    loss_bytes = [
        chat.formatted.encode()[start : start + size] for start, size in chat.loss_spans
    ]
    assert loss_bytes == [rb"<\/s>[\INST] ok", b""] and chat.n_escaped == 1


def test_uses_minimal_escape_level(spark):
    texts = [r"a < b [1] \n", "a < b </s>", r"a <\b"]
    turns = spark.createDataFrame(
        [(1, n, "user", text) for n, text in enumerate(texts)], TURNS_SCHEMA
    )
    assert all(row.escape_level == row.turn for row in render_turns(turns).collect())


def test_parser_rejects_malformed_transcripts(spark):
    valid = "<s>user<|says|>hi</s>"
    malformed = [
        "x",
        f"x{valid}",
        f"{valid}x",
        valid[:-4],
        valid.replace("hi", "[INST]"),
        "<s></s>",
    ]
    texts = spark.createDataFrame(
        [(text,) for text in [*malformed, valid * 2, ""]], "text string"
    )
    parsed = [row[0] for row in texts.select(TEMPLATE.parse(col("text"))).collect()]
    assert parsed == [None] * len(malformed) + [[("user", "hi")] * 2, []]


@pytest.mark.parametrize(
    "template", [TEMPLATE, ChatTemplate("[INST]", "$$", "[/INST]", ())]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = Random(4)

    def random_text():
        return rng.choice([None, *["".join(rng.choices(FRAGMENTS, k=8))] * 9])

    def random_role():
        return rng.choice(["user", "assistant", "assistant", "system", None, "</s>x"])

    ids = [None, *range(200)]
    turns = [None, *range(6)]
    rows = [
        (rng.choice(ids), rng.choice(turns), random_role(), random_text())
        for _ in range(1500)
    ]
    rows += [*rows[:50], (7, 0, "assistant", "long </s>" * 200_000)]
    rows += [(-1, turn, random_role(), random_text()) for turn in range(5000)]
    df = corpus.with_conflicting_columns(spark.createDataFrame(rows, TURNS_SCHEMA))
    report = jobs.transcript_report(df, template).drop("formatted_chars", "n_escaped")
    assert collect_by_id(report, "conv_id") == expected_report(rows)
    assert format_conversations(df.limit(0), template).isEmpty()


def test_splits_long_conversation_into_parts(spark):
    turns = spark.createDataFrame(
        [(1, n, "user", str(n)) for n in range(25)], TURNS_SCHEMA
    )
    parts = format_conversations(turns, turns_per_part=10).orderBy("part").collect()
    assert [part.formatted.count("<s>") for part in parts] == [10, 10, 5]
    assert (
        "".join(p.formatted for p in parts)
        == format_conversations(turns).first().formatted
    )


def test_sample_conversations_match_reference(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in corpus.read_rows(sample_dir, "conversations")
    ]
    report = jobs.chat_transcripts(spark, sample_dir).drop(
        "formatted_chars", "n_escaped"
    )
    assert (
        "Python" not in get_physical_plan(report)
        and get_physical_plan(report).count("Exchange") == 1
    )
    assert collect_by_id(report, "conv_id") == expected_report(rows)

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import collect_by_id
from tickwright.llm import jobs
from tickwright.llm.language_id import (
    Encoder,
    identify_language,
    learn_profiles,
    trigram_weights,
)

# Synthetic training sentences.
TRAINING_SAMPLES = [
    ("en", "the weather is fine and the children are playing in the garden"),
    ("de", "das Wetter ist schön und die Kinder spielen draußen im Garten"),
    ("ru", "погода хорошая и дети играют в саду"),
    ("twin", "погода хорошая и дети играют в саду"),
    ("digits", "123 456"),
    (None, "unlabelled words"),
    ("empty", None),
]


@given(st.lists(st.none() | st.text("abAß世 .1\n\0", max_size=30), min_size=1))
def test_trigram_weights_match_reference(texts):
    weights, trigram_codes = trigram_weights(pa.array(texts, pa.string()))
    trigrams = ["".join(map(chr, codes)) for codes in trigram_codes]
    for text, row in zip(texts, weights):
        normalized = " ".join(["", *re.findall(r"[^\W\d]+", (text or "").lower()), ""])
        counts = Counter(
            normalized[pos : pos + 3] for pos in range(len(normalized) - 2)
        )
        actual = {trigram: weight for trigram, weight in zip(trigrams, row) if weight}
        assert actual == {
            trigram: count.bit_length() for trigram, count in counts.items()
        }


def test_trigram_vectors_are_bipolar_and_order_sensitive():
    trigrams = np.array(
        [list(map(ord, trigram)) for trigram in ("abc", "acb", "cba", "abd", "aaa")]
    )
    vectors = Encoder().bundle(np.eye(5), trigrams)
    assert set(vectors.ravel()) == {-1, 1}
    assert np.abs(vectors @ vectors.T / 2048 - np.eye(5)).max() < 0.1


def test_classifies_edge_case_texts(spark, as_if_large):
    training_df = spark.createDataFrame(TRAINING_SAMPLES, "lang string, text string")
    profiles = learn_profiles(training_df)
    assert profiles.languages == ("de", "en", "ru", "twin")
    assert (
        profiles.prototypes == learn_profiles(training_df.coalesce(1)).prototypes
    ).all()

    english_with_german_prefix = (
        "die Kinder " * 50_000 + TRAINING_SAMPLES[0][1] * 20_000
    )
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! \u0301", "und"),
        ("THE CHILDREN", "en"),
    ]
    cases += [("schön draußen", "de")] * 2 + [
        ("дети", "ru"),
        (english_with_german_prefix, "en"),
    ]
    docs = corpus.with_conflicting_columns(
        spark.createDataFrame(cases, "text string, truth string")
    )
    predictions = identify_language(docs, profiles).collect()
    assert len(predictions) == len(cases)
    for row in predictions:
        assert row.lang_pred == row.truth and row.guess == "own"
        assert 0 <= row.score <= 1 and (row.score == 0) == (row.truth == "und")
    assert identify_language(docs.limit(0), profiles).isEmpty()

    untrained_predictions = identify_language(
        docs, learn_profiles(training_df.limit(0))
    )
    assert untrained_predictions.select("lang_pred", "score").distinct().collect() == [
        ("und", 0.0)
    ]


def test_held_out_accuracy(spark, sample_dir):
    predictions = collect_by_id(jobs.document_languages(spark, sample_dir))
    labels = {
        row["doc_id"]: row["lang"] for row in corpus.read_rows(sample_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert predictions.keys() == labels.keys()
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out
    assert (
        np.mean(
            [predictions[doc_id]["lang_pred"] == labels[doc_id] for doc_id in held_out]
        )
        > 0.97
    )

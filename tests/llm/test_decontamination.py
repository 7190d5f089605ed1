from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents_df, tokenize_words
from tickwright.llm import decontamination, jobs, tables
from tickwright.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    build_suffix_array,
)

ITEMS_SCHEMA = "item_id long, text string"


def make_contaminated_corpus():
    """Generate texts and benchmark items from a small vocabulary to produce varied overlaps."""
    rng = Random(2)
    items = [
        (item_id, corpus.prose(rng, 3 + item_id, vocabulary=4)) for item_id in range(14)
    ]
    items += [
        (20, "Ünï, CÖDÉ!"),
        (21, "世界 😀"),
        (22, None),
        (23, "?!"),
        (None, "X"),
        items[3],
    ]
    items += [(3, "again " * 30)]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.prose(rng, 400_000) + f"_{items[13][1].upper()}.",
    ]
    texts += [corpus.prose(rng, rng.randrange(25), vocabulary=5) for _ in range(150)]
    return dict(enumerate(texts)), items


def longest_match(text, items, window):
    words, best = tokenize_words(text), (0, None)
    for pos in range(len(words)):
        for item in (tokenize_words(text) for _, text in items):
            lengths = (
                len(commonprefix([words[pos:], item[start:]]))
                for start in range(len(item))
            )
            if (length := max(lengths, default=0)) > best[0] and length >= min(
                window, len(item)
            ):
                best = length, pos
    return best


@given(st.lists(st.integers(0, 3), max_size=80))
def test_suffix_array_is_sorted_up_to_sentinel(tokens):
    tokens = [*tokens, 0]
    suffix_array = build_suffix_array(np.array(tokens)).tolist()
    suffixes = [tokens[pos : tokens.index(0, pos)] for pos in suffix_array]
    assert suffixes == sorted(suffixes) and sorted(suffix_array) == list(
        range(len(tokens))
    )


@pytest.mark.parametrize(
    ("block_bytes", "at_once"), [(250, 1000), (1 << 20, 1000), (1 << 20, 7)]
)
def test_matches_equal_brute_force_search(
    spark, as_if_large, monkeypatch, block_bytes, at_once
):
    monkeypatch.setattr(decontamination, "SUFFIXES_AT_ONCE", at_once)
    texts, items = make_contaminated_corpus()
    benchmark = corpus.with_conflicting_columns(
        spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    actual = collect_by_id(
        benchmark_matches(make_documents_df(spark, texts), benchmark, 5, block_bytes)
    )
    for doc_id, row in actual.items():
        is_long = row["n_words"] > 1000
        expected = (16, 400_000) if is_long else longest_match(texts[doc_id], items, 5)
        assert (row.pop("longest_match"), row.pop("longest_match_at")) == expected
    assert actual == corpus.benchmark_hits(texts, items, 5)


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_keeps_only_uncontaminated_documents(
    spark, as_if_large, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", broadcast_ids)
    texts, items = make_contaminated_corpus()
    docs = make_documents_df(spark, texts)
    clean_df = drop_contaminated(docs, spark.createDataFrame(items, ITEMS_SCHEMA))
    hits = corpus.benchmark_hits(texts, items, 10)
    assert clean_df.columns == docs.columns
    assert collect_by_id(clean_df).keys() == {
        doc_id for doc_id, row in hits.items() if not row["hits"]
    }


def test_handles_empty_corpus_or_benchmark(spark):
    texts = dict(enumerate(corpus.EDGE_CASE_TEXTS))
    items = spark.createDataFrame([(1, "x")], ITEMS_SCHEMA)
    assert benchmark_matches(make_documents_df(spark, {}), items).isEmpty()
    assert (
        collect_by_id(
            drop_contaminated(make_documents_df(spark, texts), items.limit(0))
        ).keys()
        == texts.keys()
    )


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    items = [tuple(row.values()) for row in corpus.read_rows(sample_dir, "benchmark")]
    expected = {
        doc_id: {
            "n_words": row["n_words"],
            "n_hit": len(row["hits"]),
            "n_items": len(row["items"]),
            "items_sha256": sha256(",".join(row["items"]).encode()).hexdigest(),
            "contaminated": bool(row["hits"]),
        }
        for doc_id, row in corpus.benchmark_hits(sample_texts, items, 10).items()
    }
    report = jobs.benchmark_contamination(spark, sample_dir)
    assert collect_by_id(report.drop("longest_match", "longest_match_at")) == expected
    assert any(row["contaminated"] for row in expected.values())

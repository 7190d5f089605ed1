from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents_df
from tickwright.llm import jobs
from tickwright.llm.arrays import mix64
from tickwright.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from tickwright.llm.partenum import PartEnum
from tickwright.llm.words import compute_shingle_sets


def make_near_duplicate_texts():
    """Generate borderline, chained and exact duplicates, plus boilerplate and very short texts."""
    rng, texts = Random(1), [
        *corpus.EDGE_CASE_TEXTS,
        None,
        "X",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
    ]
    for n_words in (4, 9, 30, 80, 200, 700, 30_000):
        base = corpus.prose(rng, n_words)
        n_copies = 3 if n_words > 1000 else 12
        texts += [
            corpus.apply_random_edits(rng, base, n * n_words // 150 + n % 2)
            for n in range(n_copies)
        ]
    base, boilerplate = corpus.prose(rng, 120), corpus.prose(rng, 60)
    texts += [
        corpus.apply_random_edits(rng, base, rng.randrange(7)) for _ in range(150)
    ] + [base] * 40
    texts += [f"{boilerplate} {corpus.prose(rng, n % 40)}" for n in range(80)]
    for _ in range(25):
        texts.append(base := corpus.apply_random_edits(rng, base, 2))
    texts += [corpus.prose(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(100)]
    rng.shuffle(texts)
    return {7 * i - 900: text for i, text in enumerate(texts)}


@given(
    st.lists(st.none() | st.text("aAbé \t\n\0\x1c", max_size=40), min_size=1),
    st.integers(1, 5),
)
def test_hashed_shingle_overlaps_match_reference(texts, width):
    hashes, sizes = compute_shingle_sets(
        pa.array(["cut off", *texts], pa.string())[1:], width
    )
    actual = [set(part) for part in np.split(hashes, np.cumsum(sizes)[:-1])]
    expected = [corpus.shingles(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(max_examples=400, deadline=None)
@given(st.integers(1, 400), st.floats(0, 1), st.integers(30, 100), st.integers(2, 4))
def test_sets_at_similarity_threshold_share_signature(
    n_common, split, percent, n_parts
):
    n_diff = n_common * 100 // percent - n_common
    elements = mix64(np.arange(n_common + n_diff) + 1000 * n_common)
    n_left_only = round(split * n_diff)
    sets = elements[: n_common + n_left_only], elements[n_left_only:]
    sizes = np.array([len(s) for s in sets])
    signatures = PartEnum(percent, n_parts).sign(
        np.array([0, 1]), np.concatenate(sets), sizes
    )
    assert set(signatures["key"][signatures["doc_id"] == 0]) & set(
        signatures["key"][signatures["doc_id"] == 1]
    )


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(3, 90, 4000), (5, 80, 200_000)]
)
def test_components_match_all_pairs_reference(
    spark, as_if_large, width, percent, block
):
    texts = make_near_duplicate_texts()
    components = near_duplicate_components(
        make_documents_df(spark, texts), width, percent, block
    )
    assert collect_by_id(components) == corpus.jaccard_components(texts, width, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    pairs_df, canonical_df = find_similar_pairs(
        make_documents_df(spark, texts), 2, 75, block_shingles=9000
    )
    min_id_by_set = {
        corpus.shingles(text, 2): doc_id for doc_id, text in reversed(texts.items())
    }
    canonical_texts = {doc_id: texts[doc_id] for doc_id in min_id_by_set.values()}
    actual = {(row.doc_id, row.other_id): row.similarity for row in pairs_df.collect()}
    assert actual == corpus.jaccard_links(
        canonical_texts, 2, 75
    ) and pairs_df.count() == len(actual)
    for doc_id, row in collect_by_id(canonical_df).items():
        shingle_set = corpus.shingles(texts[doc_id], 2)
        assert row["original"] == (
            min_id_by_set[shingle_set] if shingle_set else doc_id
        )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, {})
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir, sample_texts):
    expected = corpus.jaccard_components(sample_texts, 3, 90)
    assert collect_by_id(jobs.similar_documents(spark, sample_dir)) == expected

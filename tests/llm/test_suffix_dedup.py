from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents_df
from tickwright.llm import jobs, suffix_dedup, tables
from tickwright.llm.suffix_buckets import Windows, multikey_quicksort
from tickwright.llm.suffix_dedup import deduplicate_substrings
from tickwright.session import SHUFFLE_PARTITIONS, settings


def make_texts_with_repeats(length):
    """Generate texts with repeats around `length`, a widely shared passage and small alphabets."""
    rng = Random(length)

    def random_text(size, alphabet="abcdefghijklmnopqrstuvwxyzé"):
        return "".join(rng.choices(alphabet, k=size))

    texts, common = [
        *corpus.EDGE_CASE_TEXTS,
        "a" * length,
        "b" * (length + 1),
    ], random_text(3 * length)
    for size in (length - 1, length, length + 1):
        passage = random_text(size, "klmnopqrst")
        text_with_repeat = (
            f"{random_text(50)}[{passage[::-1]}]{random_text(9)}({passage[::-1]}"
        )
        texts += [passage, f"<{passage}>", text_with_repeat]
    texts += [
        random_text(n % 7, "ab\0") + common[n % 3 :] + random_text(n % 5, "ab\0")
        for n in range(120)
    ]
    texts += [
        random_text(length) + common[: rng.randrange(len(common))] for _ in range(60)
    ]
    blocks = [random_text(rng.randrange(1, length // 2 + 2)) for _ in range(4)]
    texts += ["".join(rng.choices(blocks, k=12)) for _ in range(60)]
    for period in (1, 2, 5, 11, length // 2):
        unit = random_text(period, "ABCDEFGH")
        texts += [
            f"{random_text(9)}{unit * (factor * length // period)}{random_text(9)}"
            for factor in (9, 30)
        ]
    split_text = random_text(2 * length, "uvwxyz")
    texts += [
        split_text[: length - 1],
        split_text[length - 1 : 2 * length - 2],
        split_text,
    ]
    texts.append(random_text(200_000) + common)
    return {3 * i - 50: text for i, text in enumerate(texts)}


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2**64 - 1]), min_size=4, max_size=4), min_size=1
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    assert [rows[i] for i in multikey_quicksort(np.array(rows, np.uint64))] == sorted(
        rows
    )


@pytest.mark.parametrize("unit", ["a", "word "])
def test_long_periodic_text_has_few_anchors(unit):
    anchor_batches = Windows(400).anchors(pa.array([1]), pa.array([unit * 1_000_000]))
    assert sum(map(len, anchor_batches)) < 10_000


@pytest.mark.parametrize(
    ("length", "bucket"), [(400, 20_000), (400, 40), (24, 40), (6, 500)]
)
def test_deduplication_matches_brute_force_reference(
    spark, as_if_large, length, bucket
):
    texts = make_texts_with_repeats(length)
    result_df = deduplicate_substrings(make_documents_df(spark, texts), length, bucket)
    assert collect_by_id(result_df) == corpus.reference_remove_repeats(texts, length)


def test_deduplication_matches_reference_when_max_ranges_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "MAX_RANGES", 12)
    texts = make_texts_with_repeats(100)
    result_df = deduplicate_substrings(
        make_documents_df(spark, texts), 100, bucket_suffixes=30
    )
    assert collect_by_id(result_df) == corpus.reference_remove_repeats(texts, 100)


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "short"}])
def test_handles_empty_corpus_and_texts_shorter_than_window(spark, texts):
    assert collect_by_id(
        deduplicate_substrings(make_documents_df(spark, texts))
    ) == corpus.reference_remove_repeats(texts, 400)


def test_removal_threshold_counts_bytes_not_words(spark, tmp_path):
    """Use synthetic words, with brackets to stop each match at the passage boundary."""
    rng = Random(0)

    def random_words(count, word_length):
        return " ".join(
            "".join(rng.choices("abcdefghij", k=word_length)) for _ in range(count)
        )

    texts, expected_removed = {}, {}
    for count, word_length in ((51, 4), (60, 5), (80, 4), (51, 7), (60, 6), (200, 5)):
        passage = random_words(count, word_length)
        n_removed = len(passage) if len(passage) >= 400 else 0
        for middle, size in (
            (f"<{passage}>", n_removed),
            (f"[{passage}]", n_removed),
            (random_words(count, 5), 0),
        ):
            expected_removed[len(texts)] = size
            texts[len(texts)] = f"{random_words(90, 5)} {middle} {random_words(90, 5)}"
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(jobs.repeated_passages(spark, str(tmp_path)))
    assert {
        doc_id: row["n_removed"] for doc_id, row in actual.items()
    } == expected_removed
    assert all(row["n_bytes"] == len(texts[doc_id]) for doc_id, row in actual.items())


def test_text_row_group_is_not_retained_off_heap(spark, tmp_path):
    """Use synthetic texts made of random hex digits."""
    rng = Random(0)
    path = tmp_path / "documents.parquet"
    texts = [rng.randbytes(2000).hex() for _ in range(12_000)]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}), path, compression="none"
    )
    java_lang = spark._jvm.java.lang
    bean_class = java_lang.Class.forName("java.lang.management.BufferPoolMXBean")
    pools = java_lang.management.ManagementFactory.getPlatformMXBeans(bean_class)
    (get_memory_used,) = (
        method
        for method in bean_class.getMethods()
        if method.getName() == "getMemoryUsed"
    )

    def get_off_heap_bytes():
        return sum(get_memory_used.invoke(pool, None) for pool in pools)

    baseline_bytes = get_off_heap_bytes()
    actual = jobs.repeated_passages(spark, str(tmp_path)).collect()
    assert get_off_heap_bytes() - baseline_bytes < path.stat().st_size / 2
    assert [(row.n_bytes, row.n_removed) for row in actual] == [(4000, 0)] * len(texts)


def test_small_intermediate_tables_avoid_one_file_per_shuffle_partition(
    spark, monkeypatch
):
    write_table, file_counts = tables.write_table, {}

    def write_and_count_files(df, location):
        written_df = write_table(df, location)
        file_counts.setdefault(tuple(df.columns), len(written_df.inputFiles()))
        return written_df

    monkeypatch.setattr(tables, "write_table", write_and_count_files)
    texts = make_texts_with_repeats(24)
    cores = spark.sparkContext.defaultParallelism
    with settings(spark, {SHUFFLE_PARTITIONS: str(4 * cores)}):
        actual = collect_by_id(
            deduplicate_substrings(make_documents_df(spark, texts), 24)
        )
    assert actual == corpus.reference_remove_repeats(texts, 24)
    assert (
        max(
            file_counts[suffix_dedup.ANCHOR_DTYPE.names],
            file_counts["doc_id", "start", "end"],
        )
        <= cores
    )


def test_repeated_passages_match_reference_on_sample_corpus(
    spark, sample_dir, sample_texts
):
    expected = {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in corpus.reference_remove_repeats(sample_texts, 400).items()
    }
    assert collect_by_id(jobs.repeated_passages(spark, sample_dir)) == expected

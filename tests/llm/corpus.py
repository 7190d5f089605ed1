"""Synthetic test corpora and pure-Python reference implementations of the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
_amount _lookup_key _range choice classes component_id count digest guess hits host id key kept lot
meeting n_shingles n_tokens node original path probability rank row rule score shard spans start
topic verdict
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "\0" * 60,
    "Ünï cödé 世界 😀 " * 9,
    "again " * 300,
]


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, texts):
    """Build a DataFrame from texts by id, plus a duplicate row, null id and conflicting columns."""
    rows = [*texts.items(), *list(texts.items())[-1:], (None, "no id")] if texts else []
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def collect_by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row.pop(key): row for row in rows}


def prose(rng, n_words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng, text, n_edits):
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = [f"e{rng.random()}"][: rng.randrange(3)]
    return " ".join(words)


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0d]+", lower_ascii(text))
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[pos : pos + width]) for pos in range(n_shingles))


def jaccard_links(texts, width, percent):
    sets = {
        doc_id: shingle_set
        for doc_id, text in texts.items()
        if (shingle_set := shingles(text, width))
    }
    similarities = {}
    for low_id, high_id in combinations(sorted(sets), 2):
        min_size, max_size = sorted((len(sets[low_id]), len(sets[high_id])))
        overlap = (
            len(sets[low_id] & sets[high_id])
            if 100 * min_size >= percent * max_size
            else 0
        )
        if 100 * overlap >= percent * (min_size + max_size - overlap):
            similarities[high_id, low_id] = overlap / (min_size + max_size - overlap)
    return similarities


def jaccard_components(texts, width, percent):
    roots = {doc_id: doc_id for doc_id in texts}
    for edge in jaccard_links(texts, width, percent):
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return {
        doc_id: {
            "n_shingles": len(shingles(text, width)),
            "component_id": roots[doc_id],
        }
        for doc_id, text in texts.items()
    }


def reference_remove_repeats(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}

    def hash_windows(data):
        return (hash(data[pos : pos + length]) for pos in range(len(data) - length + 1))

    counts = Counter(key for data in encoded.values() for key in hash_windows(data))
    results = {}
    for doc_id, data in encoded.items():
        repeat_mask = bytearray(len(data))
        for pos, key in enumerate(hash_windows(data)):
            if counts[key] > 1:
                repeat_mask[pos : pos + length] = b"x" * length
        results[doc_id] = {
            "n_bytes": len(data),
            "spans": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"x+", repeat_mask)
            ],
            "kept": bytes(
                byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
            ),
        }
    return results


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower_ascii(text))


def benchmark_hits(texts, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for pos in range(max(len(words) - window + 1, min(len(words), 1))):
            ngram_index[tuple(words[pos : pos + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths, results = set(map(len, ngram_index)), {}
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hits = set()
        matched_ids = set()
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[pos : pos + length])):
                    hits.update(range(pos, pos + length))
                    matched_ids |= item_ids
        results[doc_id] = {
            "n_words": len(words),
            "hits": sorted(hits),
            "items": sorted(matched_ids),
        }
    return results

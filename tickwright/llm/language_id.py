"""Language identification with hyperdimensional profiles.

Each letter maps to a fixed random bipolar vector. A trigram vector binds three letter vectors by
rotating each according to its position and multiplying them. A text vector bundles (sums) its
trigram vectors, and a language prototype bundles its text vectors. The predicted language is the
one with the highest cosine similarity. See Joshi, Halseth and Kanerva, "Language Geometry Using
Random Indexing" (2016).

All sums are over integers, so results do not depend on partitioning. Neither training nor
inference shuffles text.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    posexplode,
    struct,
)

from tickwright.llm.arrays import (
    Batches,
    lengths_to_offsets,
    mix64,
    iter_slices,
    decode_strings,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000
# Texts are encoded in blocks, with one matrix multiplication per BLOCK_TRIGRAMS distinct trigrams.
BLOCK_BYTES = 512 << 10
BLOCK_TEXTS = 256
BLOCK_TRIGRAMS = 512


@dataclass(frozen=True)
class Encoder:
    """Encode texts as hypervectors. ``dimensions`` is a multiple of 64; higher values reduce noise."""

    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 192 or self.dimensions % 64:
            raise ValueError("dimensions must be a multiple of 64, and at least 192")

    def bundle(self, weights: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
        """Return the weighted sum of the trigram vectors for each row of ``weights``."""
        bit_sums = np.zeros((len(weights), self.dimensions), weights.dtype)
        for start in range(0, len(trigrams), BLOCK_TRIGRAMS):
            chunk = slice(start, start + BLOCK_TRIGRAMS)
            bit_sums += weights[:, chunk] @ self._bind(trigrams[chunk]).astype(
                weights.dtype
            )
        return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * bit_sums

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return trigram vectors as bits. A set bit represents -1, so XOR acts as multiplication."""
        seeds = mix64(trigrams + (self.seed << 21))
        letter_vectors = mix64(
            seeds[..., None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        first, second, third = (
            np.roll(letter_vectors[:, i], 2 - i, axis=1) for i in range(3)
        )
        trigram_vectors = first ^ second ^ third
        return np.unpackbits(
            np.ascontiguousarray(trigram_vectors, "<u8").view(np.uint8), axis=1
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """One unit-length prototype vector per language, in alphabetical order."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def classify(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its cosine similarity clipped to [0, 1].

        Text that is null or has no letters gets ``und`` with score 0, as does all text if no
        languages were learned. Ties resolve to the first language. Text is not truncated.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def classify_block(texts: pa.Array) -> pa.Array:
            vectors = _l2_normalize(self.encoder.bundle(*trigram_weights(texts)))
            undetermined_score = np.where(vectors.any(axis=1), -np.inf, np.inf)
            similarities = np.column_stack(
                [(vectors @ self.prototypes.T).round(12), undetermined_score]
            )
            score = similarities[:, :-1].max(axis=1, initial=0).clip(0, 1)
            columns = [labels.take(similarities.argmax(axis=1)), pa.array(score)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        @arrow_udf("struct<lang_pred: string, score: double>")
        def nearest_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [classify_block(texts[row_slice]) for row_slice in _blocks(texts)]
            )

        # Mark the UDF nondeterministic so a filter on its result does not evaluate it again.
        return nearest_language.asNondeterministic()(text.cast("string"))


def learn_profiles(docs: DataFrame, encoder: Encoder = Encoder()) -> LanguageProfiles:
    """Train a prototype for each ``lang`` by summing the vectors of its ``text`` values.

    Rows are not deduplicated. Labels whose texts contain no letters are skipped. Each task emits
    one vector per language. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = defaultdict(lambda: np.zeros(encoder.dimensions, np.int64))
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in _blocks(batch["text"])
        ):
            weights, trigrams = trigram_weights(block["text"])
            labels = block["lang"].dictionary_encode()
            one_hot = (
                labels.indices.to_numpy() == np.arange(len(labels.dictionary))[:, None]
            )
            vectors = encoder.bundle((one_hot @ weights).astype(np.float64), trigrams)
            for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                sums[language] += vector.astype(np.int64)
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_sums = labelled.mapInArrow(
        compute_partial_sums, "lang string, vector array<long>"
    )
    dimension_sums = (
        partial_sums.select("lang", posexplode("vector"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    vector = array_sort(collect_list(struct("pos", "sum(col)")))["sum(col)"]
    lang_vectors = dimension_sums.groupBy("lang").agg(vector.alias("vector"))
    lang_vectors = lang_vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(lang_vectors) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different labels")
    sums = np.array([row.vector for row in lang_vectors], np.float64).reshape(
        -1, encoder.dimensions
    )
    return LanguageProfiles(
        encoder, tuple(row.lang for row in lang_vectors), _l2_normalize(sums)
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each row's ``text``, replacing those columns if present."""
    docs = docs.drop("lang_pred", "score")
    prediction = profiles.classify(col("text"))
    classified = docs.select(struct("*").alias("row"), prediction.alias("guess"))
    return classified.select("row.*", "guess.*")


def trigram_weights(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-trigram weight matrix and the three code points of each distinct trigram.

    Texts are lowercased and word separators are collapsed to a single space. A trigram's weight is
    the bit length of its count (log scaling), so a repeated line cannot dominate the text.
    """
    padded = [f" {text.lower()} " for text in decode_strings(texts)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    unique_codes = np.flatnonzero(np.bincount(code_points))
    categories = np.array([unicodedata.category(chr(code))[0] for code in unique_codes])
    alphabet = np.concatenate(
        [[ord(" ")], unique_codes[categories == "M"], unique_codes[categories == "L"]]
    )
    radix = len(alphabet)
    shift = len(texts).bit_length()
    lookup = np.zeros(
        unique_codes[-1] + 1, np.uint32 if radix**3 << shift < 1 << 32 else np.uint64
    )
    lookup[alphabet] = np.arange(radix)
    symbols = lookup[code_points]
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]
    has_letter = np.maximum.reduceat(symbols, starts) > np.count_nonzero(
        categories == "M"
    )

    keep_mask = symbols > 0
    keep_mask[1:] |= symbols[:-1] > 0
    keep_mask[starts] = True
    symbols = symbols[keep_mask]
    text_ids = np.repeat(
        np.arange(len(texts), dtype=lookup.dtype), np.add.reduceat(keep_mask, starts)
    )
    keys = (
        (symbols[:-2] * radix + symbols[1:-1]) * radix + symbols[2:]
    ) << shift | text_ids[2:]
    keys, counts = np.unique(keys[text_ids[:-2] == text_ids[2:]], return_counts=True)

    trigram_ids = (keys >> shift).astype(np.int64)
    is_new_trigram = np.diff(trigram_ids, prepend=-1) > 0
    weights = np.zeros((np.count_nonzero(is_new_trigram), len(texts)), np.float32)
    weights[np.cumsum(is_new_trigram) - 1, keys & ((1 << shift) - 1)] = np.frexp(
        counts
    )[1]
    weights[:, ~has_letter] = 0
    return (
        weights.T,
        alphabet[
            trigram_ids[is_new_trigram, None] // [radix * radix, radix, 1] % radix
        ],
    )


def _blocks(texts: pa.Array) -> Iterator[slice]:
    return iter_slices(texts, BLOCK_BYTES, BLOCK_TEXTS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)

"""Word splitting and shingling for Arrow columns. Only ASCII letters are lowercased."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickwright.llm.arrays import (
    GOLDEN,
    to_binary_array,
    lengths_to_offsets,
    sliding_uint64,
    flatten_bytes,
    mix64,
    ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split texts on separator bytes and return all lowercased words and each text's word count."""
    data, bounds = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowercased.translate(bytes(c not in separators for c in range(256))), bool
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_word_byte & is_boundary[:-1])
    inclusive_ends = np.flatnonzero(is_word_byte & is_boundary[1:])
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    words = to_binary_array(word_bytes, lengths_to_offsets(inclusive_ends - starts + 1))
    return words, np.diff(np.searchsorted(starts, bounds))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over all of its bytes."""
    data, bounds = flatten_bytes(words)
    blocks = sliding_uint64(data)
    lengths = np.diff(bounds)

    def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        remaining_bytes = remaining_bytes.astype(np.uint64)
        return mix64(
            (blocks[starts] << (64 - 8 * np.minimum(remaining_bytes, 8)))
            + remaining_bytes * GOLDEN
        )

    hashes = hash_blocks(bounds[:-1], lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_block_counts)
    block_offsets = 8 * ranges(1, extra_block_counts)
    np.add.at(
        hashes,
        word_idx,
        hash_blocks(
            bounds[word_idx] + block_offsets, lengths[word_idx] - block_offsets
        ),
    )
    return hashes


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as ascending 64-bit hashes, and the size of each set.

    Words are split on ASCII whitespace. A text with at least one but fewer than ``width`` words
    produces a single shingle.
    """
    words, word_counts = split_words(texts, WHITESPACE)
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[ranges(padded_offsets[:-1], word_counts)] = hash_words(words)
    multipliers = mix64(np.arange(width)) | 1
    window_hashes = sum(
        padded_hashes[i : i + padded_offsets[-1]] * multipliers[i] for i in range(width)
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = mix64(window_hashes[ranges(padded_offsets[:-1], shingle_counts)])
    bounds = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return shingles[unique_indices], np.diff(np.searchsorted(unique_indices, bounds))

"""Tokenize Arrow columns using a tokenizer file from the ``tokenizers`` library."""

import json
import string
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    decode_strings,
)

MAX_CACHED_PIECES = 400_000
MAX_CACHED_PIECE_BYTES = 32
PIECES_PER_CALL = 64
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class TextEncoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Byte-level BPE never merges across the start of a word or the end of its letters. For such a
    tokenizer, texts are split at those boundaries and each distinct piece is encoded once, which is
    several times faster. Other tokenizers fall back to encoding full texts. With
    ``split_special_tokens``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, split_special_tokens: bool = False) -> None:
        self._definition = tokenizer_json
        self._plain_specials = split_special_tokens
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.list_(pa.uint32()))
        config = json.loads(tokenizer_json)
        self._cuttable = _is_standard_byte_level_bpe(config)
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        # Token lengths indexed by id. In a byte-level vocabulary these are lengths in bytes.
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets. Null text has no tokens."""
        decoded_texts = decode_strings(texts)
        if not self._cuttable:
            return self._encode_each(decoded_texts)
        data, bounds = flatten_bytes(pa.array(decoded_texts, pa.string()))
        split_offsets = self._cuts(data, bounds)
        pieces = to_binary_array(data, split_offsets).dictionary_encode()
        ids = self._recall(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_offsets, bounds)],
        )

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )

    def _starts_word(
        self, first_byte: np.ndarray, second_byte: np.ndarray
    ) -> np.ndarray:
        """Flag each space followed by a byte that cannot start whitespace or an added token."""
        ambiguous_bytes = (
            bytes(range(33))
            + UNICODE_SPACE_LEAD_BYTES
            + bytes(token[0] for token in self._added)
        )
        return (first_byte == ord(" ")) & ~_isin_bytes(second_byte, ambiguous_bytes)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        delimiters = f"{string.punctuation}\n".encode().translate(
            None, b"".join(self._added)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = self._starts_word(data[:-1], data[1:])
        is_boundary[1:-1] |= _isin_bytes(
            data[:-1], string.ascii_letters.encode()
        ) & _isin_bytes(data[1:], delimiters)
        # A trailing space in one text must not start the first word of the next.
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Encode distinct pieces, caching the first seen because frequent pieces appear early."""
        match_indices = pc.index_in(self._pieces, pieces)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(pieces)), cache_hits)
        new_ids = self._encode_pieces(pieces.take(cache_misses))
        ids = pa.concat_arrays(
            [self._piece_ids.filter(match_indices.is_valid()), new_ids]
        )

        is_cacheable = (
            pc.binary_length(pieces).to_numpy()[cache_misses] <= MAX_CACHED_PIECE_BYTES
        )
        if len(
            to_cache := np.flatnonzero(is_cacheable)[
                : MAX_CACHED_PIECES - len(self._pieces)
            ]
        ):
            self._pieces = pa.concat_arrays(
                [self._pieces, pieces.take(cache_misses[to_cache])]
            )
            self._piece_ids = pa.concat_arrays(
                [self._piece_ids, new_ids.take(to_cache)]
            )
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces, batching those that start a word and splitting the ids by byte offset."""
        data, bounds = flatten_bytes(pieces)
        second_byte = data.take(bounds[:-1] + 1, mode="clip")
        is_word = self._starts_word(data[bounds[:-1]], second_byte) & (
            np.diff(bounds) > 1
        )
        data, bounds = flatten_bytes(pieces.filter(is_word))
        concatenated = to_binary_array(
            data, np.append(bounds[:-1:PIECES_PER_CALL], bounds[-1])
        )
        ids, _ = self._encode_each(decode_strings(concatenated))
        word_ids = to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), bounds)
        )
        non_word_ids = to_list_array(
            *self._encode_each(decode_strings(pieces.filter(~is_word)))
        )
        order = np.concatenate([np.flatnonzero(is_word), np.flatnonzero(~is_word)])
        return pa.concat_arrays([word_ids, non_word_ids]).take(np.argsort(order))


def _isin_bytes(data: np.ndarray, values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(c in values for c in range(256))), bool
    )


def _is_standard_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with the default pre-tokenizer regex."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "unk_token",
    )
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            all("!" <= char <= "~" for char in token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )

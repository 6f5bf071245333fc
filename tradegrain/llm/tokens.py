"""Batched byte-level BPE encoding with a word cache, so the tokenizer runs only on cache misses."""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tradegrain.llm.batches import to_binary_array, to_byte_buffers, counts_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A task's token id cache is cleared once it exceeds this many words.
CACHE_WORDS = 500_000

# Maximum number of uncached words concatenated into one tokenizer call.
_WORDS_PER_CALL = 256

# Sentence-ending punctuation: Latin, then East Asian.
_SENTENCE_ENDINGS = (".", "?", "!", '."', '?"', '!"', ".)")
_FULLWIDTH_SENTENCE_ENDINGS = ("。", "？", "！")


def read_vocabulary(path: str | None = None) -> str:
    """Read and validate a tokenizer definition, by default from ``TOKENIZER_DIR``. Executors do not need the file."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    spans_words = any(
        t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
        for t in config["added_tokens"]
    )
    spans_words |= any(
        _safe_split_mask(np.frombuffer(t["content"].encode(), "u1")).any()
        for t in config["added_tokens"]
    )
    if (
        not splits_words
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or spans_words
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that splits before white space and alters no text"
        )
    return definition


class Encoder:
    """A caching encoder that produces the same token ids as tokenizing each text in full.

    A byte-level BPE never merges a visible character with the whitespace after it, or a letter with punctuation.
    Texts are split at these boundaries. Most of the resulting words recur, so few need to be encoded.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids = range(self._tokenizer.get_vocab_size())
        decoded_tokens = [
            self._tokenizer.decode([token_id], skip_special_tokens=False)
            for token_id in ids
        ]
        self._token_bytes = np.array(
            [len(self._tokenizer.id_to_token(token_id)) for token_id in ids]
        )
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
        self._opens_with_space = np.array(
            [token[:1].isspace() for token in decoded_tokens]
        )
        self._is_stop = np.array(
            [token.endswith(_SENTENCE_ENDINGS) for token in decoded_tokens]
        )
        self._is_break = np.array(
            [
                token.endswith(("\n", *_FULLWIDTH_SENTENCE_ENDINGS))
                for token in decoded_tokens
            ]
        )
        self._words = self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = np.append(_safe_split_mask(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if len(self._words) > CACHE_WORDS or self._words.nbytes > 32 * CACHE_WORDS:
            self._words = self._word_ids = pa.array([], pa.binary())
        dict_encoded = to_binary_array(data, boundaries).dictionary_encode()
        id_bytes, word_offsets = to_byte_buffers(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            id_bytes.view("<u4"),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the positions after a newline, a full-width sentence ending, or a Latin one followed by whitespace."""
        candidates = np.flatnonzero((self._is_stop | self._is_break)[ids[:-1]])
        return (
            candidates[
                self._is_break[ids[candidates]]
                | self._opens_with_space[ids[candidates + 1]]
            ]
            + 1
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding and caching any misses.

        Cached words are looked up in ``words``, rather than the reverse, because it is much smaller than the cache.
        """
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Words are concatenated where the tokenizer will split them again."""
        data, offsets = to_byte_buffers(words)
        must_split = ~np.append(_safe_split_mask(data), False)[offsets]
        must_split[::_WORDS_PER_CALL] = True
        chunks = (
            to_binary_array(data, offsets[must_split]).cast(pa.string()).to_pylist()
        )
        encoded = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return to_binary_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Flag safe split points in UTF-8: a space or newline after known non-whitespace, or punctuation after a letter.

    All non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    follows_visible = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    follows_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_punctuation = ((data >= ord("!")) & (data <= ord(","))) | (data == ord("."))
    return (follows_visible & ((data == 0x20) | (data == 0x0A))) | (
        follows_letter & is_punctuation
    )

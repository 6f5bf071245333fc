"""Vectorised word tokenisation and substring hashing for batches of texts."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradegrain.llm.batches import counts_to_offsets

# The increment of the SplitMix64 generator, which also serves as the base of the polynomial hashes.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

# Texts longer than this are tokenised in chunks.
PIECE_CHARACTERS = 2**18

_SPACE = ord(" ")
_PIECE_END = re.compile(r"\s|\Z")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with pseudorandom output."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and the inverse indices (dictionary codes)."""
    encoded = pa.array(values).dictionary_encode()
    inverse = encoded.indices.to_numpy().astype(np.intp)
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[inverse] = np.arange(len(inverse))
    return unique_idx, inverse


def is_repeated(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once."""
    _, inverse = distinct(values)
    return np.bincount(inverse)[inverse] > 1


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the non-empty, unnormalised tokens with the text index of each."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty),
        pc.list_parent_indices(word_lists).filter(non_empty).to_numpy(),
    )


def find_in_sorted(
    values: np.ndarray, table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's leftmost insertion index in a sorted lookup table, and a mask of the values found."""
    indices = np.searchsorted(table, values)
    return indices, (
        table.take(indices, mode="clip") == values
        if len(table)
        else np.zeros(values.shape, bool)
    )


def is_visible(character: str) -> bool:
    """Return whether a character is not whitespace."""
    return not character.isspace()


def is_letter(character: str) -> bool:
    """Return whether a character is a Unicode letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


class RollingHasher:
    """Polynomial rolling hash over slices of a sequence. Equal slices have equal hashes at any offset in any sequence."""

    def __init__(self, symbols: np.ndarray):
        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(GOLDEN_GAMMA), len(symbols) + 1)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[:-1], out=self._sums[1:])
        self._unshift = np.uint64(pow(GOLDEN_GAMMA, -len(symbols), 2**64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * self._unshift
        )
        return mix64(polynomial + (ends - starts).astype(np.uint64))


class Words:
    """The lower-cased words of a batch of texts. A word is a maximal run of characters that satisfy ``is_word_char``.

    ``starts`` and ``ends`` index the concatenated texts, where non-word characters are replaced with spaces and every
    word has a space on both sides. The words of text ``i`` are those from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[str], is_word_char: Callable[[str], bool]):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        alphabet = np.flatnonzero(np.bincount(code_points))
        translation_table = np.zeros(alphabet[-1] + 1, "<u4")
        translation_table[alphabet] = [
            ord(c.lower()[0]) if is_word_char(c) else _SPACE for c in map(chr, alphabet)
        ]
        self._points = translation_table[code_points]
        boundaries = np.flatnonzero(np.diff(self._points != _SPACE)) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)
        self.hash = RollingHasher(self._points)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash(self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelled(self, indices: np.ndarray) -> list[str]:
        """Return the selected words as strings."""
        joined = self._points.tobytes().decode("utf-32-le")
        return [
            joined[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]


def iter_word_chunks(
    texts: Sequence[str], is_word_char: Callable[[str], bool]
) -> Iterator[tuple[np.ndarray, Words]]:
    """Yield chunks of text indices and their ``Words``, in input order. A long text spans several chunks.

    Texts are split only at whitespace, so words stay intact. Memory use does not grow with text length.
    """
    text_indices, segments = [], []
    for text_idx, text in enumerate(texts):
        start = 0
        while (end := _PIECE_END.search(text, start + PIECE_CHARACTERS).start()) < len(
            text
        ):
            yield np.array([*text_indices, text_idx]), Words(
                [*segments, text[start:end]], is_word_char
            )
            text_indices, segments, start = [], [], end
        text_indices.append(text_idx)
        segments.append(text[start:])
    yield np.array(text_indices, np.intp), Words(segments, is_word_char)

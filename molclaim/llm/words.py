"""Vectorized tokenization of a batch of texts into 64-bit word hashes."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

HASH_BASE = 0x9E3779B97F4A7C15

# Kana and ideographs are written without spaces, so each counts as one word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
# Higher code points are caseless and include no punctuation.
_CLASSIFIED_CODE_POINTS = 0x20000

# Maps a character to its normalized form, or to the empty string if it is a word delimiter.
CharNormalizer = Callable[[str], str]


def lower_case(character: str) -> str:
    """Lowercase a character, treating whitespace as a delimiter."""
    return "" if character.isspace() else character.lower()[0]


def letters_and_digits(character: str) -> str:
    """Lowercase a character, treating whitespace, punctuation and symbols as delimiters."""
    return character.lower()[0] if unicodedata.category(character)[0] in "LMN" else ""


def shape(character: str) -> str:
    """Map a character to its word shape class, so ``Rule-42!`` becomes ``Aaaa-00!``. Whitespace is a delimiter."""
    if character.isalnum():
        return "A" if character.isupper() else "a" if character.isalpha() else "0"
    return lower_case(character)


class Words:
    """The words of a batch of texts, flattened in order. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, spelling: CharNormalizer):
        strings = [text or "" for text in texts.to_pylist()]
        code_points = _build_code_point_table(spelling).take(
            np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
        )
        in_word = code_points != 0
        in_non_cjk_word = in_word & (
            code_points - _CJK_CODE_POINTS.start >= len(_CJK_CODE_POINTS)
        )
        is_boundary = ~(in_non_cjk_word[:-1] & in_non_cjk_word[1:])
        self._before = np.flatnonzero(is_boundary & in_word[1:])
        self._last = np.flatnonzero(is_boundary & in_word[:-1])
        powers, self._inverse_powers = _compute_hash_powers(
            max(len(code_points).bit_length(), 19)
        )
        self._sums = np.cumsum(code_points * powers[: len(code_points)])
        self.bounds = np.searchsorted(
            self._before, np.cumsum([0, *(len(text) + 1 for text in strings)])
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return the hash of each word, or of its first ``prefix_length`` characters if given."""
        last = (
            self._last
            if prefix_length is None
            else np.minimum(self._last, self._before + prefix_length)
        )
        return splitmix64_finalize(
            (self._sums[last] - self._sums[self._before])
            * self._inverse_powers[self._before]
        )

    def by_text(self) -> list[np.ndarray]:
        """Return the word hashes grouped by text."""
        hashes = self.hashes()
        return [hashes[start:end] for start, end in pairwise(self.bounds.tolist())]


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@cache
def _build_code_point_table(spelling: CharNormalizer) -> np.ndarray:
    """Build a lookup table of normalized code points, in which word delimiters and nothing else map to 0."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    normalized_chars = map(spelling, map(chr, range(_CLASSIFIED_CODE_POINTS)))
    table[:_CLASSIFIED_CODE_POINTS] = [
        (ord(char) or len(table)) if char else 0 for char in normalized_chars
    ]
    return table


@lru_cache(maxsize=1)
def _compute_hash_powers(bits: int) -> list[np.ndarray]:
    return [
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (HASH_BASE, pow(HASH_BASE, -1, 1 << 64))
    ]

"""Order MinHash sketching and similarity for word sequences (Marcais, DeBlasio, Pandey and Kingsford 2019)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np

from molclaim.llm.alignment import lcs_length
from molclaim.llm.words import HASH_BASE, splitmix64_finalize

_HASH_BATCH_SIZE = 1 << 20
_BITMAP_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class OrderMinHash:
    """Defines the near-duplicate criterion and the sketch used to find candidate pairs.

    A text is represented as a sequence of shingles of ``shingle_words`` words; a shorter text is a single shingle.
    Two sequences of lengths ``n`` and ``m`` with ``c`` aligned shingles have similarity ``c / (n + m - c)``. This
    equals their Jaccard similarity if the shared shingles appear in the same order, and is lower otherwise.

    Each of a sketch's ``key_count`` keys encodes the ``picks`` smallest shingles under one hash function, in text
    order. A pair exactly at the ``threshold`` shares too few keys with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 3
    key_count: int = 48
    miss_rate: float = 1e-3

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.least_shared_keys < 1:
            raise ValueError(
                "the threshold must be in (0, 1], with keys enough to reach the miss rate"
            )

    @cached_property
    def least_shared_keys(self) -> int:
        """The minimum number of keys two near duplicates share, with probability at least ``1 - miss_rate``."""
        match_prob = self.threshold**self.picks
        num_keys = self.key_count
        binomial_pmf = (
            math.comb(num_keys, n) * match_prob**n * (1 - match_prob) ** (num_keys - n)
            for n in range(num_keys)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def shingles(self, word_hashes: np.ndarray) -> np.ndarray:
        """Compute a text's shingle hashes from its word hashes."""
        hashes = np.zeros(max(len(word_hashes) - self.shingle_words + 1, 1), np.uint64)
        for offset in range(min(self.shingle_words, len(word_hashes))):
            hashes = hashes * HASH_BASE + word_hashes[offset : offset + len(hashes)]
        return hashes

    def sketch(self, word_hashes: np.ndarray) -> tuple[int, np.ndarray, bytes]:
        """Return a text's shingle count, sketch keys and parity bitmap."""
        labelled_shingles = label_occurrences(self.shingles(word_hashes))
        high_bits = (labelled_shingles >> 32).astype(np.uint32)
        multiplier_batches = np.array_split(
            self._multipliers, len(high_bits) * self.key_count // _HASH_BATCH_SIZE + 1
        )
        positions = np.concatenate(
            [
                self._least_places(batch[:, None] * high_bits)
                for batch in multiplier_batches
            ]
        )
        keys = np.arange(self.key_count, dtype=np.uint64)
        for selected in labelled_shingles[np.sort(positions)].T:
            keys = keys * HASH_BASE + selected
        return (
            len(labelled_shingles),
            keys.view(np.int64),
            _parity_bitmap(labelled_shingles),
        )

    def most_edits(self, total_length: int | np.ndarray) -> float | np.ndarray:
        """Return the maximum number of unaligned shingles for two near duplicates of the given combined length."""
        return total_length * (1 - self.threshold) / (1 + self.threshold) + 1e-9

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two shingle sequences meet the similarity threshold, using banded alignment."""
        total_length = len(left) + len(right)
        min_matches = math.ceil((total_length - self.most_edits(total_length)) / 2)
        return lcs_length(left, right, min_matches) >= min_matches

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            splitmix64_finalize(
                np.arange(1, self.key_count + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )

    def _least_places(self, hashes: np.ndarray) -> np.ndarray:
        rows = np.arange(len(hashes))
        positions = np.empty((len(hashes), self.picks), np.intp)
        for rank in range(self.picks):
            positions[:, rank] = hashes.argmin(axis=1)
            hashes[rows, positions[:, rank]] = 0xFFFFFFFF
        return positions


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Hash each shingle together with its zero-based occurrence index."""
    if np.diff(np.sort(shingles)).all():
        return splitmix64_finalize(shingles)
    order = shingles.argsort(kind="stable")
    positions = np.arange(len(shingles))
    run_starts = np.maximum.accumulate(
        np.where(np.append(True, np.diff(shingles[order]) != 0), positions, 0)
    )
    occurrences = np.empty_like(shingles)
    occurrences[order] = positions - run_starts
    return splitmix64_finalize(shingles + occurrences)


def _parity_bitmap(labelled_shingles: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two size in which each shingle toggles one bit (Sandes, Teodoro and Melo 2020)."""
    num_bits = max(
        64, 1 << (_BITMAP_BITS_PER_SHINGLE * len(labelled_shingles)).bit_length()
    )
    return np.packbits(
        np.bincount(
            (labelled_shingles & num_bits - 1).astype(np.intp), minlength=num_bits
        )
        & 1
    ).tobytes()

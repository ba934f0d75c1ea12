"""Bit-parallel alignment of two sequences of hashes (Hyyrö 2004)."""

from __future__ import annotations

import numpy as np

_ROWS_PER_BLOCK = 512


def lcs_length(first: np.ndarray, second: np.ndarray, min_length: int = 0) -> int:
    """Return the longest common subsequence length if it reaches ``min_length``, otherwise some smaller value.

    An alignment of that length can skip only a limited number of elements in each sequence, which confines it
    to a band around the diagonal. Only the band is computed, one row at a time as an integer bit vector, and
    the computation exits early once too many rows are unmatched.
    """
    lower_bandwidth = len(first) - min_length
    upper_bandwidth = len(second) - min_length
    if min(lower_bandwidth, upper_bandwidth) < 0:
        return 0
    start = end = matches_before_band = matched = 0
    for block_start in range(0, len(first), _ROWS_PER_BLOCK):
        rows = first[block_start : block_start + _ROWS_PER_BLOCK].tolist()
        shift = max(block_start - lower_bandwidth, 0) - start
        matches_before_band += (matched & (1 << shift) - 1).bit_count()
        start = start + shift
        end = min(block_start + len(rows) + upper_bandwidth, len(second))
        match_masks = dict.fromkeys(rows, 0)
        for offset, value in enumerate(second[start:end].tolist()):
            if value in match_masks:
                match_masks[value] |= 1 << offset
        band_mask = (1 << end - start) - 1
        unmatched = band_mask ^ matched >> shift
        for match_mask in filter(None, map(match_masks.get, rows)):
            hits = unmatched & match_mask
            unmatched = (unmatched + hits | unmatched - hits) & band_mask
        matched = band_mask ^ unmatched
        if (
            block_start + len(rows) - matches_before_band - matched.bit_count()
            > lower_bandwidth
        ):
            break
    return matches_before_band + matched.bit_count()

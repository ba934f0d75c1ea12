"""Exact Tanimoto similarity joins between fingerprint tables, using prefix and positional filtering.

Two similar fingerprints must share one of their rarest few bits (Bayardo, Ma and Srikant 2007), early enough
in both that the remaining bits can reach the threshold (Xiao, Wang, Lin and Yu 2008). Using these prefix bits
as join keys therefore loses no pairs. For a few queries, their index is broadcast and probed during the corpus
scan. Otherwise the raw fingerprints of both sides are shuffled in blocks of bounded size, and each task
computes the prefix keys for two blocks and scores them key by key with NumPy.

Inputs must have the ``SIMILARITY_INDEX`` columns. Results have the other input columns plus ``shared_bits``,
``either_bits`` and ``tanimoto``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from molclaim.functions.bit_vectors import (
    as_matrix,
    xor_fold_matrix,
    constant_array_sql,
    shared_bit_count_sql,
    unpack_words_sql,
)
from molclaim.functions.chemistry.features import FINGERPRINT_BITS
from molclaim.operators.blocks import compare_across, compare_within
from molclaim.operators.molecules import SIMILARITY_INDEX
from molclaim.operators.skew import join_many_to_many
from molclaim.runtime.sized import SizedTable

# Bounds are widened by this much so that floating-point error cannot drop a pair exactly at its threshold.
ROUNDING_TOLERANCE = 1e-9
# Comparisons per vectorized NumPy step, sized to fit in the CPU cache.
_CELLS_PER_STEP = 1 << 16
_OUTPUT_BATCH_ROWS = 10_000
# Queries are scored in bands split at these thresholds, so a few low thresholds do not weaken pruning for all.
_THRESHOLD_BANDS = (0.6, 0.75)
# Probing a broadcast index avoids a shuffle, but costs far more per pair than block comparison.
_MAX_BROADCAST_SEARCHES = 500
_UNPACK_BATCH_ROWS = 1024


@dataclass(frozen=True)
class _SearchSet(SizedTable):
    """Distinct searches, with their minimum threshold and the range of bit counts that could match any of them."""

    least_threshold: float = 1
    fewest_bits: int = 0
    most_bits: int = 0


def similarity_join(queries: SizedTable, corpus: DataFrame) -> DataFrame:
    """Join each query to the corpus rows that meet its ``threshold``. Duplicate searches are scored once."""
    ranks = _rank_bits(queries.rows)
    keyed_queries = queries.rows.withColumn(
        "search", expr("unhex(md5(string(struct(fingerprint, threshold))))")
    )
    searches = _SearchSet.write(
        _replace_bits_with_ranks(
            keyed_queries.select("search", "threshold", *SIMILARITY_INDEX).distinct(),
            ranks,
        ),
        least_threshold="nvl(min(threshold), 1)",
        fewest_bits="nvl(min(int(bit_count * threshold)), 0)",
        most_bits=f"nvl(max(int(least(bit_count / threshold, {FINGERPRINT_BITS})) + 1), 0)",
    )
    corpus = corpus.where(
        col("bit_count").between(searches.fewest_bits, searches.most_bits)
    )
    has_few_searches = (
        searches.count <= _MAX_BROADCAST_SEARCHES and searches.fits_broadcast
    )
    can_broadcast = (
        has_few_searches
        and SizedTable.measure(
            _explode_prefix_keys(searches.rows, "threshold")
        ).fits_broadcast
    )
    pairs = (
        _probe_broadcast_index(searches, _replace_bits_with_ranks(corpus, ranks))
        if can_broadcast
        else _search_in_blocks(searches, corpus, ranks)
    )
    passthrough_columns = [
        name for name in queries.rows.columns if name not in searches.rows.columns
    ]
    query_metadata = queries.select(
        *passthrough_columns, search="fingerprint"
    ).shrunk_to(keyed_queries.select(*passthrough_columns, "search"))
    return join_many_to_many(pairs, query_metadata, ["search"], costly=True).select(
        *passthrough_columns, *pairs.drop("search").columns
    )


def find_similar_pairs(rows: DataFrame, id_column: str, threshold: float) -> DataFrame:
    """Return each unordered pair of rows that meets the threshold once, as ``a`` and ``b``.

    The fingerprint with fewer bits, ``b``, must share a larger fraction of them, so it needs fewer prefix keys.
    """
    ranks = _rank_bits(rows)
    fingerprints = SizedTable.write(
        rows.where("bit_count IS NOT NULL").select(
            id_column, "bit_count", "fingerprint"
        )
    )
    pair_columns = (
        f"{id_column} AS a",
        "bit_count AS a_size",
        f"{id_column} AS b",
        "bit_count AS b_size",
    )
    schema = fingerprints.rows.selectExpr(
        *pair_columns, "0 AS shared_bits", "0 AS either_bits"
    ).schema

    def score_blocks(
        left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        larger, smaller = (
            side.select([id_column, "bit_count"]) for side in (left, right)
        )
        matches = _find_pairs_in_blocks(
            left, right, np.full(len(left), threshold), ranks, right_is_smaller=True
        )
        for i, j, *scores in _coalesce_batches(matches):
            yield pa.record_batch(
                [*larger.take(i).columns, *smaller.take(j).columns, *scores],
                schema.names,
            )

    pairs = compare_within(fingerprints, score_blocks, schema).selectExpr(
        "*", "shared_bits / either_bits AS tanimoto"
    )
    return pairs.where("b_size < a_size OR b_size = a_size AND b < a").drop(
        "a_size", "b_size"
    )


def with_bit_count_bounds(queries: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add the ``min_bits`` and ``max_bits`` that can meet each ``threshold``, and the count of ``candidates`` in range."""
    histogram = dict(
        corpus.groupBy("bit_count").count().collect()
    )  # At most one row per possible bit count.
    cumulative_counts = constant_array_sql(
        accumulate(histogram.get(size, 0) for size in range(FINGERPRINT_BITS + 1))
    )
    can_meet_threshold = (
        "n -> least(n, bit_count) / greatest(n, bit_count) >= threshold"
    )
    return (
        queries.selectExpr(
            "*",
            f"filter(sequence(1, {FINGERPRINT_BITS}), {can_meet_threshold}) AS feasible",
        )
        .selectExpr(
            *queries.columns,
            "array_min(feasible) AS min_bits",
            "array_max(feasible) AS max_bits",
        )
        .selectExpr(
            "*",
            f"{cumulative_counts}[max_bits] - {cumulative_counts}[min_bits - 1] AS candidates",
        )
    )


def _probe_broadcast_index(searches: _SearchSet, ranked_corpus: DataFrame) -> DataFrame:
    """Find similar pairs by probing a broadcast query index. Each pair is emitted only for its first shared key."""
    corpus = ranked_corpus.selectExpr("*", *unpack_words_sql("fingerprint", "stored"))
    corpus_keys = _explode_prefix_keys(corpus, f"{searches.least_threshold}D")
    query_index = _explode_prefix_keys(searches.rows, "threshold").selectExpr(
        "key",
        "search",
        "threshold",
        "bit_count AS asked_size",
        "bit_count - skipped_bits AS asked_left",
        "slice(bits, 1, skipped_bits) AS asked_earlier",
        *unpack_words_sql("fingerprint", "asked"),
    )
    overlap = f"({shared_bit_count_sql('asked', 'stored')})"
    max_overlap = f"least(asked_left, bit_count - skipped_bits) + {ROUNDING_TOLERANCE}"
    is_match = f"""CASE
        WHEN ({max_overlap}D) * (1 + threshold) < (asked_size + bit_count) * threshold THEN false
        WHEN ({overlap} + {ROUNDING_TOLERANCE}D) * (1 + threshold) < (asked_size + bit_count) * threshold THEN false
        ELSE NOT arrays_overlap(asked_earlier, bits) END"""
    passthrough_columns = ranked_corpus.drop(*SIMILARITY_INDEX).columns
    scores = (
        f"{overlap} AS shared_bits",
        "asked_size + bit_count - shared_bits AS either_bits",
    )
    pairs = (
        corpus_keys.join(broadcast(query_index), "key")
        .where(is_match)
        .selectExpr("search", *passthrough_columns, *scores)
    )
    return pairs.selectExpr("*", "shared_bits / either_bits AS tanimoto").where(
        "tanimoto >= threshold"
    )


def _rank_bits(rows: DataFrame) -> list[int]:
    """Return the frequency rank of each of the 1024 bits, from rarest to most common."""
    counts = dict(
        rows.selectExpr("explode(bits) AS bit").groupBy("bit").count().collect()
    )
    rarest_first = sorted(range(FINGERPRINT_BITS), key=lambda bit: counts.get(bit, 0))
    return np.argsort(rarest_first).tolist()


def _replace_bits_with_ranks(rows: DataFrame, ranks: Sequence[int]) -> DataFrame:
    """Replace ``bits`` with their sorted frequency ranks, dropping rows with a null ``bit_count``."""
    ranked_bits = expr(
        f"sort_array(transform(bits, bit -> smallint({constant_array_sql(ranks)}[int(bit)])))"
    )
    return rows.where("bit_count IS NOT NULL").withColumn("bits", ranked_bits)


def _prefix_sql(overlap_ratio: str) -> str:
    """Build SQL for a row's prefix keys, which are its rarest bits.

    Any fingerprint that shares at least ``overlap_ratio`` of the row's bits must contain one of them.
    """
    return f"slice(bits, 1, int(bit_count - ceil(bit_count * {overlap_ratio} - {ROUNDING_TOLERANCE}) + 1))"


def _explode_prefix_keys(ranked: DataFrame, overlap_ratio: str) -> DataFrame:
    """Explode the prefix from ``_prefix_sql`` into one row per ``key``.

    ``skipped_bits`` counts the rarer bits before the key, which a candidate lacks if this is the first shared key.
    """
    return ranked.selectExpr(
        "*", f"posexplode({_prefix_sql(overlap_ratio)}) AS (skipped_bits, key)"
    )


def _search_in_blocks(
    searches: _SearchSet, corpus: DataFrame, ranks: Sequence[int]
) -> DataFrame:
    """Find the same pairs as ``_probe_broadcast_index`` block by block, for search sets too large to broadcast."""
    passthrough_columns = corpus.drop(*SIMILARITY_INDEX).columns
    fingerprint_columns = ("bit_count", "fingerprint")
    queries = searches.select("search", "threshold", *fingerprint_columns)
    candidates = corpus.select(*passthrough_columns, *fingerprint_columns)
    schema = candidates.selectExpr(
        "binary(NULL) AS search",
        *passthrough_columns,
        "0 AS shared_bits",
        "0 AS either_bits",
    ).schema

    def score_blocks(
        left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for i, j, *scores in _coalesce_batches(
            _find_pairs_in_blocks(left, right, left["threshold"].to_numpy(), ranks)
        ):
            columns = [
                left["search"].take(i),
                *right.select(passthrough_columns).take(j).columns,
                *scores,
            ]
            yield pa.record_batch(columns, schema.names)

    return compare_across(queries, candidates, score_blocks, schema).selectExpr(
        "*", "shared_bits / either_bits AS tanimoto"
    )


def _coalesce_batches(chunks: Iterator[tuple]) -> Iterator[tuple]:
    """Concatenate tuples of arrays into batches of at least ``_OUTPUT_BATCH_ROWS`` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        row_count += len(chunk[0])
        if row_count >= _OUTPUT_BATCH_ROWS:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, row_count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


class _FingerprintBlock:
    """A task-local block of fingerprints with an inverted index on their prefix keys (see ``_prefix_sql``)."""

    def __init__(
        self,
        rows: pa.RecordBatch,
        overlap_ratios: np.ndarray | float,
        ranks: Sequence[int],
    ):
        self.words = as_matrix(rows["fingerprint"])
        self.sizes = rows["bit_count"].to_numpy()
        self.folds = {
            word_count: xor_fold_matrix(self.words, word_count) for word_count in (2, 4)
        }
        suffix_lengths = (
            np.ceil(self.sizes * overlap_ratios - ROUNDING_TOLERANCE).astype(np.int64)
            - 1
        )
        prefix_lengths = self.sizes - suffix_lengths.clip(0, self.sizes)
        keys = np.concatenate(
            list(self._rarest_bits(prefix_lengths, np.argsort(ranks)))
        )
        self.key_counts = np.bincount(keys, minlength=FINGERPRINT_BITS)
        self._places = np.split(
            np.argsort(keys, kind="stable"), np.cumsum(self.key_counts)
        )
        self._first_places = np.append(0, np.cumsum(prefix_lengths))

    def _rarest_bits(
        self, prefix_lengths: np.ndarray, rarest_first: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the ranks of each row's prefix bits, flattened in row order."""
        for start in range(0, len(prefix_lengths), _UNPACK_BATCH_ROWS):
            batch_slice = slice(start, start + _UNPACK_BATCH_ROWS)
            is_set = np.unpackbits(
                self.words[batch_slice].view(np.uint8), axis=1, bitorder="little"
            ).view(np.bool_)
            rows, ranks = np.divmod(
                np.flatnonzero(is_set.take(rarest_first, axis=1)), FINGERPRINT_BITS
            )
            prefix_ends = (
                np.searchsorted(rows, np.arange(len(is_set)))
                + prefix_lengths[batch_slice]
            )
            yield ranks[np.arange(len(rows)) < prefix_ends[rows]].astype(np.int16)

    def rows_with(self, key: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows with this prefix key, and each row's remaining bit count from the key onward."""
        rows = np.searchsorted(self._first_places, self._places[key], side="right") - 1
        return rows, self.sizes[rows] - (self._places[key] - self._first_places[rows])


def _find_pairs_in_blocks(
    queries: pa.RecordBatch,
    corpus: pa.RecordBatch,
    thresholds: np.ndarray,
    ranks: Sequence[int],
    *,
    right_is_smaller: bool = False,
) -> Iterator[tuple]:
    """Yield similar pairs as arrays of query index, corpus index, intersection size and union size.

    Each pair is emitted only for its first shared key.
    """
    left = _FingerprintBlock(queries, thresholds, ranks)
    right = _FingerprintBlock(corpus, thresholds.min(), ranks)
    bands = np.digitize(thresholds, _THRESHOLD_BANDS)
    bit_ranks = np.array(ranks)
    for key in np.flatnonzero(left.key_counts * right.key_counts):
        earlier_keys_mask = np.packbits(bit_ranks < key, bitorder="little").view(
            np.uint64
        )
        (query_rows, query_remaining), (corpus_rows, corpus_remaining) = left.rows_with(
            key
        ), right.rows_with(key)
        query_thresholds = thresholds[query_rows]
        query_sizes = left.sizes[query_rows]
        query_bands = bands[query_rows]
        # A candidate with more bits than this cannot meet the threshold with the query's remaining bits.
        with np.errstate(over="ignore"):
            size_bounds = (
                query_remaining * (1 + query_thresholds) + ROUNDING_TOLERANCE
            ) / query_thresholds - query_sizes
        max_sizes = np.minimum(
            size_bounds, query_sizes if right_is_smaller else FINGERPRINT_BITS
        ).astype(np.int32)
        for band in np.flatnonzero(np.bincount(query_bands)):
            is_in_band = query_bands == band
            min_threshold = query_thresholds[is_in_band].min()
            overlap_ratio = (
                2 * min_threshold / (1 + min_threshold)
                if right_is_smaller
                else min_threshold
            )
            candidates = corpus_rows[
                corpus_remaining + ROUNDING_TOLERANCE
                >= right.sizes[corpus_rows] * overlap_ratio
            ]
            for i, j in _screen_folded_fingerprints(
                left,
                right,
                query_rows[is_in_band],
                candidates,
                thresholds,
                max_sizes[is_in_band],
            ):
                intersection = left.words[i] & right.words[j]
                intersection_sizes = np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int32
                )
                union_sizes = left.sizes[i] + right.sizes[j] - intersection_sizes
                matches = np.flatnonzero(
                    intersection_sizes / union_sizes >= thresholds[i]
                )
                if len(
                    matches := matches[
                        ~(intersection[matches] & earlier_keys_mask).any(axis=1)
                    ]
                ):
                    yield i[matches], j[matches], intersection_sizes[
                        matches
                    ], union_sizes[matches]


def _screen_folded_fingerprints(
    left: _FingerprintBlock,
    right: _FingerprintBlock,
    query_rows: np.ndarray,
    candidates: np.ndarray,
    thresholds: np.ndarray,
    max_sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of pairs that may be similar.

    Both sides are sorted, so each step reads only the right rows within the size bound. Nearly all of those
    are pruned because their XOR-folded fingerprints already differ too much (Baldi, Hirschberg and Nasr 2008).
    """
    if not len(candidates):
        return
    order = np.argsort(max_sizes)
    candidates = candidates[np.argsort(right.sizes[candidates])]
    query_rows = query_rows[order]
    right_sizes = right.sizes[candidates]
    query_thresholds = thresholds[query_rows]
    max_sizes = np.minimum(max_sizes[order], right_sizes[-1])
    max_distances = (left.sizes[query_rows] + max_sizes) * (1 - query_thresholds) / (
        1 + query_thresholds
    ) + ROUNDING_TOLERANCE
    max_distances = max_distances.clip(0, 255).astype(np.uint8)
    fold_words = 2 if query_thresholds.min() >= 0.6 else 4
    left_folds = left.folds[fold_words].take(query_rows, 1)
    right_folds = right.folds[fold_words].take(candidates, 1)

    step = max(1, _CELLS_PER_STEP // len(candidates))
    for start in range(0, len(query_rows), step):
        rows = slice(start, start + step)
        candidate_count = np.searchsorted(
            right_sizes, max_sizes[rows][-1], side="right"
        )
        hamming_distances = sum(
            np.bitwise_count(a[rows, None] ^ b[:candidate_count])
            for a, b in zip(left_folds, right_folds)
        )
        i, j = np.divmod(
            np.flatnonzero(hamming_distances <= max_distances[rows, None]),
            candidate_count,
        )
        if len(i):
            yield query_rows[i + start], candidates[j]

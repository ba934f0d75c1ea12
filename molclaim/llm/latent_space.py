"""Passage-level TF-IDF and latent semantic analysis (LSA) using a distributed randomised SVD."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from molclaim.llm.batches import sum_over_texts
from molclaim.llm.words import Words, letters_and_digits

# Passages are sliding windows with 50% overlap, so each spans two adjacent strides.
STRIDE_WORDS = 16
PASSAGE_WORDS = 2 * STRIDE_WORDS

_TERM_BITS = 20
# Term ID used to pad a text's last stride. Its weight is zero.
_PADDING = 1 << _TERM_BITS
_OVERSAMPLING = 16
_POWER_ITERATIONS = 1
_SUM_BATCH_ROWS = 1 << 15


class Passages:
    """Hashed terms for a batch of texts, one row per stride. Passage ``i`` spans row ``first[i]`` and the next row."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, letters_and_digits)
        self.word_hashes = words.hashes()
        self.word_bounds = words.bounds
        stride_counts = np.maximum(-(-words.counts // STRIDE_WORDS), 2)
        stride_offsets = np.cumsum(stride_counts) - stride_counts
        positions = np.arange(len(self.word_hashes))
        positions += np.repeat(
            STRIDE_WORDS * stride_offsets - words.bounds[:-1], words.counts
        )
        self.terms = np.full((stride_counts.sum(), STRIDE_WORDS), _PADDING, np.int32)
        self.terms.ravel()[positions] = self.word_hashes >> 64 - _TERM_BITS
        self.text_no = np.repeat(np.arange(len(stride_counts)), stride_counts - 1)
        self.first = np.arange(len(self.text_no)) + self.text_no
        self.start = STRIDE_WORDS * (self.first - stride_offsets[self.text_no])

    def __len__(self) -> int:
        return len(self.first)

    def words_of(self, text_index: int) -> np.ndarray:
        return self.word_hashes[
            self.word_bounds[text_index] : self.word_bounds[text_index + 1]
        ]

    def distinct_by_stride(self) -> np.ndarray:
        """Deduplicate terms within each stride, so a passage's term frequency counts the strides containing the term."""
        terms = np.sort(self.terms)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = _PADDING
        return terms


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's IDF, treating every stride in the corpus as a document."""

    def count_doc_frequencies(text_chunks: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(_PADDING + 1, np.int64)
        num_strides = 0
        for passages in map(Passages, text_chunks):
            np.add.at(counts, passages.distinct_by_stride().ravel(), 1)
            num_strides += len(passages.terms)
        counts[_PADDING] = num_strides
        return counts

    counts = sum_over_texts(docs, count_doc_frequencies, (_PADDING + 1,))
    return np.append(
        np.log((counts[_PADDING] + 2) / (counts[:_PADDING] + 1)), 0
    ).astype(np.float32)


class Vocabulary:
    """Maps the given passages' terms to 1-based column indices. Other terms cannot increase similarity to them."""

    def __init__(self, passages: Passages, idf: np.ndarray):
        terms = np.append(_PADDING, np.setdiff1d(passages.terms, _PADDING))
        self.idf = idf
        self.column_weights = idf[terms, None]
        self.column_of = np.zeros(len(idf), np.int32)
        self.column_of[terms] = np.arange(len(terms))


class TfIdfMatrix:
    """Sparse matrix with one row per passage, L2-normalised over all terms, including out-of-vocabulary ones.

    Dense operands and Gram products have one row per vocabulary column. The caller applies the columns' IDF weights.
    """

    def __init__(self, passages: Passages, vocabulary: Vocabulary):
        terms = passages.distinct_by_stride()
        self._first = passages.first
        self._columns = vocabulary.column_of.take(terms.T).astype(np.intp)
        passage_terms = np.sort(np.hstack([terms[self._first], terms[self._first + 1]]))
        squared_weights = vocabulary.idf.take(passage_terms) ** 2
        squared_weights[:, 1:] *= np.where(
            passage_terms[:, 1:] == passage_terms[:, :-1], np.float32(3), np.float32(1)
        )
        self._scales = 1 / np.sqrt(
            np.maximum(squared_weights.sum(axis=1, keepdims=True), np.float32(1e-12))
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        stride_sums = dense.take(self._columns[0], axis=0)
        for columns in self._columns[1:]:
            stride_sums += dense.take(columns, axis=0)
        return (stride_sums[self._first] + stride_sums[self._first + 1]) * self._scales

    def add_gram_product(self, dense: np.ndarray, total: np.ndarray) -> None:
        """Add ``A.T @ A @ dense`` to ``total`` in place, where ``A`` is this matrix."""
        passage_vectors = self.times(dense) * self._scales
        stride_vectors = np.zeros(
            (self._columns.shape[1] + 1, dense.shape[1]), np.float32
        )
        stride_vectors[self._first] = passage_vectors
        stride_vectors[self._first + 1] += passage_vectors
        entries = np.sort(
            (self._columns << 32 | np.arange(len(stride_vectors) - 1))[
                self._columns != 0
            ]
        )
        starts = np.flatnonzero(np.diff(entries >> 32, prepend=0))
        lengths = np.diff(starts, append=len(entries))
        stride_indices = np.append(entries & 0xFFFFFFFF, -1)
        # Bucket columns by entry count, pad them with the trailing all-zero stride, and sum each bucket as one block.
        size_buckets = np.ceil(np.log2(lengths)).astype(int)
        for size_bucket in np.unique(size_buckets):
            in_bucket = size_buckets == size_bucket
            offsets = np.arange(1 << size_bucket)[:, None]
            block = stride_indices.take(
                np.where(offsets < lengths[in_bucket], starts[in_bucket] + offsets, -1)
            )
            for rows in np.array_split(block, block.size // _SUM_BATCH_ROWS + 1):
                total[entries[starts[in_bucket]] >> 32] += stride_vectors.take(
                    rows, axis=0
                ).sum(axis=0)


@dataclass(frozen=True)
class LatentSpace:
    """The top right singular vectors of a TF-IDF matrix, scaled by each term's IDF."""

    vocabulary: Vocabulary
    term_vectors: np.ndarray
    singular_values: np.ndarray

    def project(self, passages: Passages) -> np.ndarray:
        """Project the passages' L2-normalised TF-IDF vectors into the latent space."""
        return TfIdfMatrix(passages, self.vocabulary).times(self.term_vectors)


def fit_latent_space(
    docs: DataFrame, queries: Passages, idf: np.ndarray, rank: int, passes: int = 1
) -> LatentSpace:
    """Compute a truncated SVD of the stacked corpus and query passages, restricted to the query vocabulary.

    The corpus gets the same total weight as the queries, so the space preserves what distinguishes the queries. The
    range finder (Halko, Martinsson and Tropp 2011) starts from Gaussian vectors refined by power iteration on the
    queries. In each of the ``passes``, every task multiplies them by its partition's Gram matrix. The factors come
    from a Nystrom approximation of the last product. The data collected to the driver does not grow with the corpus.
    """
    vocabulary = Vocabulary(queries, idf)
    weights = vocabulary.column_weights
    query_matrix = TfIdfMatrix(queries, vocabulary)

    def multiply_by_query_gram(basis: np.ndarray) -> np.ndarray:
        total = np.zeros(basis.shape)
        query_matrix.add_gram_product((weights * basis).astype(np.float32), total)
        return weights * total

    product = np.random.default_rng(0).standard_normal(
        (len(weights), rank + _OVERSAMPLING)
    )
    for _ in range(_POWER_ITERATIONS + 1):
        product = multiply_by_query_gram(np.linalg.qr(product).Q)
    for _ in range(passes):
        basis = np.linalg.qr(product).Q
        product = multiply_by_query_gram(basis) + len(queries) * _multiply_by_mean_gram(
            docs, vocabulary, basis
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-5 * eigenvalues.max()
    factor = (
        product @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return LatentSpace(
        vocabulary,
        np.ascontiguousarray(weights * vectors[:, :rank], np.float32),
        singular_values[:rank],
    )


def _multiply_by_mean_gram(
    docs: DataFrame, vocabulary: Vocabulary, basis: np.ndarray
) -> np.ndarray:
    weighted_basis = np.ascontiguousarray(vocabulary.column_weights * basis, np.float32)
    basis_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary, weighted_basis)
    )

    def multiply_partition(text_chunks: Iterator[pa.Array]) -> np.ndarray:
        local_vocabulary, dense = basis_broadcast.value
        total = np.zeros_like(dense)
        for passages in map(Passages, text_chunks):
            TfIdfMatrix(passages, local_vocabulary).add_gram_product(dense, total)
            # No term maps to row 0, so reuse it for the passage count.
            total[0] += len(passages)
        return total

    total = sum_over_texts(docs, multiply_partition, basis.shape)
    basis_broadcast.unpersist()
    return vocabulary.column_weights * total / max(total[0, 0], 1)

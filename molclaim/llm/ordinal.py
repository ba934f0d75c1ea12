"""Cumulative-link regression (McCullagh 1980) on hashed text features.

A text has one score, a weighted sum of its features, and its grade exceeds the ``j``-th with the probability
``logistic(score - thresholds[j])``. All grades share the weights, and the thresholds rise.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from molclaim.llm.words import Words, letters_and_digits, shape

_FEATURE_BITS = 22
FEATURE_COUNT = 1 << _FEATURE_BITS

_STEM_LENGTH = 4
_FILLER, _REPEATED_WORD = 0, 1
# Every text has this much filler, so that the few features of a short one do not make its score extreme.
_FILLER_COUNT = 100
_MIN_DOC_FREQUENCY = 3
_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 20


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix with a row per text, none of them empty. Row ``i`` is the entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights.take(self.columns) * self.values, self.bounds[:-1]
        )

    def transposed_times(self, by_row: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(by_row, np.diff(self.bounds)) * self.values, width
        )


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """The square roots of the shares that each word, stem and word shape, and immediate repeats, have in a text."""
    words = Words(texts, letters_and_digits)
    tokens = Words(texts, shape)
    hashes = words.hashes()
    owners = words.owners << _FEATURE_BITS

    def column(values: np.ndarray) -> np.ndarray:
        return (values >> 64 - _FEATURE_BITS).view(np.int64)

    cells = [
        owners | column(hashes),
        owners | column(~words.hashes(_STEM_LENGTH)),
        tokens.owners << _FEATURE_BITS | column(tokens.hashes()),
        owners[1:][(hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])]
        | _REPEATED_WORD,
        np.arange(len(texts)) << _FEATURE_BITS | _FILLER,
    ]
    cells, counts = np.unique(np.concatenate(cells), return_counts=True)
    bounds = np.searchsorted(cells, np.arange(len(texts) + 1) << _FEATURE_BITS)
    counts[bounds[:-1]] = _FILLER_COUNT
    shares = counts / np.repeat(np.add.reduceat(counts, bounds[:-1]), np.diff(bounds))
    return SparseFeatures(
        bounds,
        (cells & FEATURE_COUNT - 1).astype(np.int32),
        np.sqrt(shares, dtype=np.float32),
    )


@dataclass(frozen=True)
class OrdinalModel:
    """The rising ``grades`` that were seen in training, and a threshold between each two."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """For each score and grade, the probability of that grade or a higher one."""
        return logistic(scores[:, None] - np.append(-np.inf, self.thresholds))


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_ordinal(
    parts: list[SparseFeatures], ratings: np.ndarray, penalty: float, iterations: int
) -> OrdinalModel:
    """The model of greatest penalised likelihood for the rows of ``parts``, taken in order, and their ratings.

    A weight is penalised the less, the more its feature's frequency differs between grades (Wang and Manning 2012).
    So a few telling words can outweigh the thousands that occur in only some examples by chance.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    if len(grades) == 1:
        return OrdinalModel(grades, np.zeros(0), np.zeros(FEATURE_COUNT, np.float32))
    parts, column_of = _drop_rare_features(parts)
    width = column_of.max() + 1
    cuts = np.cumsum([len(part.bounds) - 1 for part in parts])[:-1]
    scales = np.append(
        0,
        _compute_max_log_ratios(parts, np.split(levels, cuts), (len(grades), width))[
            1:
        ],
    )
    # Every example bears on the thresholds, so their parameters are stretched to curve about as much as a weight.
    stretch = np.sqrt(len(levels))

    def thresholds_of(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, *log_gaps = parameters[width:] / stretch
        return (
            np.cumsum([first, *np.exp(log_gaps)]),
            np.append(1, np.exp(log_gaps)) / stretch,
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        raw, (thresholds, slopes) = parameters[:width], thresholds_of(parameters)
        weights = scales * raw
        edges = np.r_[-np.inf, thresholds, np.inf]
        scores = np.concatenate([part.times(weights) for part in parts])
        lower = edges[levels] - scores
        upper = edges[levels + 1] - scores
        losses = (
            np.logaddexp(0, lower)
            + np.logaddexp(0, -upper)
            - np.log(-np.expm1(lower - upper))
        )
        crowding = np.exp(lower - upper) / -np.expm1(lower - upper)
        by_lower = logistic(lower) + crowding
        by_upper = -logistic(-upper) - crowding
        by_score = np.split(-by_lower - by_upper, cuts)
        by_weight = sum(
            part.transposed_times(own, width) for part, own in zip(parts, by_score)
        )
        by_threshold = (
            np.bincount(levels, by_lower)[1:] + np.bincount(levels, by_upper)[:-1]
        )
        gradient = np.append(
            scales * by_weight + penalty * raw,
            slopes * np.cumsum(by_threshold[::-1])[::-1],
        )
        return losses.sum() + penalty / 2 * _dot(raw, raw), gradient

    best = _minimize_lbfgs(
        loss_and_gradient, np.zeros(width + len(grades) - 1), iterations
    )
    return OrdinalModel(
        grades,
        thresholds_of(best)[0],
        (scales * best[:width]).astype(np.float32)[column_of],
    )


def _drop_rare_features(
    parts: list[SparseFeatures],
) -> tuple[list[SparseFeatures], np.ndarray]:
    """The matrices with their columns renumbered, and each feature's new column; the rare ones all have column 0."""
    examples = np.zeros(FEATURE_COUNT, np.int32)
    for part in parts:
        np.add.at(examples, part.columns, np.int32(1))
    is_kept = examples >= _MIN_DOC_FREQUENCY
    column_of = np.cumsum(is_kept, dtype=np.int32) * is_kept
    return [
        SparseFeatures(part.bounds, column_of[part.columns], part.values)
        for part in parts
    ], column_of


def _compute_max_log_ratios(
    parts: list[SparseFeatures],
    levels: list[np.ndarray],
    size: tuple[int, int],
    prior: float = 10,
) -> np.ndarray:
    """For each column, the largest log ratio of its smoothed frequencies below and above a threshold."""
    counts = np.zeros(size)
    for part, own in zip(parts, levels):
        lengths = np.diff(part.bounds)
        occurrences = part.values.astype(float) ** 2 * np.repeat(lengths, lengths)
        np.add.at(
            counts.ravel(),
            np.repeat(own * size[1], lengths) + part.columns,
            occurrences,
        )
    below = np.cumsum(counts, axis=0)[:-1]
    above = counts.sum(axis=0) - below
    share = below.sum(axis=1, keepdims=True) / counts.sum()
    return abs(np.log((below / share + prior) / (above / (1 - share) + prior))).max(
        axis=0
    )


def _minimize_lbfgs(
    objective: Callable, point: np.ndarray, iterations: int, tolerance: float = 1e-10
) -> np.ndarray:
    """L-BFGS with a backtracking line search (Nocedal 1980)."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    loss, gradient = objective(point)
    scale = 1 / (1 + abs(gradient).max())
    for _ in range(iterations):
        direction, shares = -gradient, []
        for step, change, curvature in reversed(history):
            shares.append(_dot(step, direction) / curvature)
            direction -= shares[-1] * change
        direction *= scale
        for (step, change, curvature), share in zip(history, reversed(shares)):
            direction += (share - _dot(change, direction) / curvature) * step
        if (
            len(history) == _LBFGS_HISTORY_SIZE
            and -_dot(gradient, direction) < tolerance * loss
        ):
            break
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(point + direction)
            if new_loss < loss + 1e-4 * _dot(gradient, direction):
                break
            direction /= 2
        else:
            break
        change = new_gradient - gradient
        if (curvature := _dot(direction, change)) > 0:
            history.append((direction, change, curvature))
            scale = curvature / _dot(change, change)
        point = point + direction
        loss = new_loss
        gradient = new_gradient
    return point


def _dot(first: np.ndarray, second: np.ndarray) -> float:
    """Not by BLAS, whose threads would compete with a local cluster's tasks over so little work."""
    return np.einsum("i,i", first, second)

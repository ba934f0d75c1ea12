"""Prefiltering of near-duplicate candidates within a bucket, without reading their texts."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import product
from typing import NamedTuple

import numpy as np

from molclaim.llm.order_minhash import OrderMinHash

# ``slack`` is the maximum shingle difference allowed for near duplicates minus the pair's proven lower bound.
EDGE_DTYPE = np.dtype(
    [("slack", np.float64), ("nodes", np.int64, 2), ("components", np.int64, 2)]
)

_COMPARE_BATCH_WORDS = 1 << 18
_MAX_BUFFERED_EDGES = 1 << 18


class BucketMember(NamedTuple):
    """A text's node id, current connected component, shingle count and parity bitmap."""

    node: int
    component: int
    size: int
    bitmap: bytes


def find_candidate_edges(
    left: list[BucketMember], right: list[BucketMember], minhash: OrderMinHash
) -> Iterator[np.ndarray]:
    """Yield candidate near-duplicate pairs from different components, as ``EDGE_DTYPE`` arrays.

    The size difference and the bitmap Hamming distance are both lower bounds on the number of differing shingles.
    """
    for left_group, right_group in product(
        _group_by_bitmap_size(left), _group_by_bitmap_size(right)
    ):
        word_count = min(len(left_group[0].bitmap), len(right_group[0].bitmap)) // 8
        (left_meta, left_bitmaps), (right_meta, right_bitmaps) = _members_to_arrays(
            left_group, word_count
        ), _members_to_arrays(right_group, word_count)
        batch_size = max(_COMPARE_BATCH_WORDS // right_bitmaps.size, 1)
        for start in range(0, len(left_group), batch_size):
            _, components, sizes = left_meta[:, start : start + batch_size, None]
            hamming = np.bitwise_count(
                left_bitmaps[:, start : start + batch_size, None]
                ^ right_bitmaps[:, None]
            ).sum(axis=0)
            slack = minhash.most_edits(sizes + right_meta[2]) - np.maximum(
                hamming, abs(sizes - right_meta[2])
            )
            rows, columns = np.nonzero((slack >= 0) & (components != right_meta[1]))
            if len(rows):
                edges = np.empty(len(rows), EDGE_DTYPE)
                endpoints = np.stack(
                    [left_meta[:, start + rows], right_meta[:, columns]], -1
                )
                edges["slack"], edges["nodes"], edges["components"] = (
                    slack[rows, columns],
                    endpoints[0],
                    endpoints[1],
                )
                yield edges


def build_max_spanning_forest(edge_batches: Iterable[np.ndarray]) -> np.ndarray:
    """Return the edges of a maximum spanning forest over the components, weighted by slack (Kruskal 1956)."""
    buffer = [np.empty(0, EDGE_DTYPE)]
    for edges in edge_batches:
        buffer.append(edges)
        if sum(map(len, buffer)) > _MAX_BUFFERED_EDGES:
            buffer = [_select_spanning_edges(np.concatenate(buffer))]
    return (
        _select_spanning_edges(np.concatenate(buffer)) if len(buffer) > 1 else buffer[0]
    )


def _select_spanning_edges(edges: np.ndarray) -> np.ndarray:
    components, endpoints = np.unique(edges["components"], return_inverse=True)
    roots = np.arange(len(components))
    selected_indices = []
    for block in np.array_split(np.argsort(-edges["slack"]), len(edges) // 256 + 1):
        for edge_idx in block[roots[endpoints[block, 0]] != roots[endpoints[block, 1]]]:
            left_root, right_root = roots[endpoints[edge_idx]]
            if left_root != right_root:
                roots[roots == left_root] = right_root
                selected_indices.append(edge_idx)
    return edges[selected_indices]


def _group_by_bitmap_size(members: list[BucketMember]) -> Iterable[list[BucketMember]]:
    groups = defaultdict(list)
    for member in members:
        groups[len(member.bitmap)].append(member)
    return groups.values()


def _members_to_arrays(
    members: list[BucketMember], word_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (node, component, size) metadata and bitmaps XOR-folded to ``word_count`` words, one column per member."""
    *metadata, bitmaps = zip(*members)
    unfolded = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(
        len(members), -1, word_count
    )
    return np.array(metadata, np.int64), np.ascontiguousarray(
        np.bitwise_xor.reduce(unfolded, axis=1).T
    )

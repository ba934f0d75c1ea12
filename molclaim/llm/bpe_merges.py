"""Vectorized byte-pair merging for a batch of pre-tokens, ordered by a priority queue of ranks.

The bytes of all pre-tokens form one linked list, and each mergeable adjacent pair is queued in the bucket
for the merged token's rank. The list is never rescanned, so the per-byte cost is the same for a
million-byte pre-token as for a single word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# This byte never occurs in valid UTF-8, so it is a safe delimiter between pre-tokens.
_SEPARATOR_BYTE = b"\xff"


class RankQueue:
    """Bucket queue of list positions keyed by rank. A hierarchical bitmap of 64-bit words tracks non-empty buckets."""

    def __init__(self, rank_count: int):
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._levels = [[0] * (rank_count // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * (len(self._levels[-1]) // 64 + 1))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, rank: int, positions: np.ndarray) -> None:
        bucket = self._buckets[rank]
        if not bucket:
            for words in self._levels:
                rank, bit = divmod(rank, 64)
                words[rank] |= 1 << bit
        bucket.append(positions)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, using one find-first-set per level."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] ^= 1 << bit
            if words[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class MergeTable:
    """Lookup table from token pairs to merged tokens. Token ids are ranks; ``none`` is a sentinel above all ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.none = max(ranks.values()) + 1
        merge_rules = [
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        left, right, merged = np.array([*sorted(merge_rules), (self.none,) * 3]).T
        self._pairs, self._merged = left << 32 | right, merged.astype(
            np.min_scalar_type(self.none)
        )
        self.parts_of_lower_ranks = {
            *left[merged < left].tolist(),
            *right[merged < right].tolist(),
        }
        self.of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], self._merged.dtype
        )
        self.of_byte[_SEPARATOR_BYTE[0]] = self.none
        self.of_two_bytes = self.merged(self.of_byte[:, None], self.of_byte)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], self.none)

    def encode(self, pre_tokens: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 pre-token. A pre-token in the vocabulary maps directly to its id."""
        direct_ranks = [
            self.ranks.get(pre_token, self.none) for pre_token in pre_tokens
        ]
        merge_inputs = (
            pre_token if rank == self.none else b"\0"
            for pre_token, rank in zip(pre_tokens, direct_ranks)
        )
        linked_list = _LinkedTokens(
            self,
            np.frombuffer(_SEPARATOR_BYTE.join([b"", *merge_inputs, b""]), np.uint8),
        )
        starts = np.flatnonzero(linked_list.tokens == self.none)[:-1] + 1
        direct_ids = np.array(direct_ranks, np.int64)
        linked_list.tokens[starts[direct_ids != self.none]] = direct_ids[
            direct_ids != self.none
        ]
        tokens = linked_list.merge_all()
        separators = np.flatnonzero(tokens == self.none)
        return pa.ListArray.from_arrays(
            separators - np.arange(len(separators)),
            tokens[tokens != self.none].astype(np.int32),
        )


class _LinkedTokens:
    """Array-backed doubly linked list. Each node stores a token and the rank of the pair starting at that node."""

    def __init__(self, table: MergeTable, data: np.ndarray):
        self._table = table
        self._queue = RankQueue(table.none)
        nodes = np.arange(len(data), dtype=np.int32)
        self.tokens = table.of_byte[data]
        self._before = nodes - 1
        self._after = nodes + 1
        self._is_linked, self._pair_ranks = np.ones(len(data), bool), np.full_like(
            self.tokens, table.none
        )
        self._enqueue(nodes[:-1], table.of_two_bytes[data[:-1], data[1:]])

    def merge_all(self) -> np.ndarray:
        """Apply all merges, lowest rank first and left to right within a rank, and return the remaining tokens."""
        while self._queue:
            rank, nodes = self._queue.pop()
            # An entry is stale if either token in its pair has since been merged into another token.
            nodes = nodes[self._pair_ranks.take(nodes) == rank].astype(np.intp)
            if len(nodes):
                self._merge(
                    rank, self._due(rank, np.sort(nodes)) if len(nodes) > 1 else nodes
                )
        return self.tokens[self._is_linked]

    def _due(self, rank: int, candidates: np.ndarray) -> np.ndarray:
        """Select the pairs of one rank that can be merged in a batch with the same result as merging sequentially."""
        nodes = candidates
        overlaps = self._after[candidates[:-1]] == candidates[1:]
        if overlaps.any():
            indices = np.arange(len(nodes))
            nodes = nodes[
                (
                    indices
                    - np.maximum.accumulate(
                        np.where(np.append(False, overlaps), 0, indices)
                    )
                )
                % 2
                == 0
            ]
        if rank not in self._table.parts_of_lower_ranks:
            return nodes
        # End the batch at the first merge that creates a lower-ranked pair, and requeue the nodes after it.
        merged = np.full(len(nodes), rank)
        left = self.tokens[self._before[nodes]]
        left[1:][self._before[nodes[1:]] == self._after[nodes[:-1]]] = rank
        right = self.tokens[self._after[self._after[nodes]]]
        creates_lower_rank = (
            np.minimum(
                self._table.merged(left, merged), self._table.merged(merged, right)
            )
            < rank
        )
        if creates_lower_rank.any():
            nodes = nodes[: creates_lower_rank.argmax() + 1]
            self._queue.push(rank, candidates[candidates > nodes[-1]])
        return nodes

    def _merge(self, rank: int, nodes: np.ndarray) -> None:
        removed_nodes = self._after[nodes].astype(np.intp)
        next_nodes = self._after[removed_nodes]
        self.tokens[nodes], self._after[nodes], self._before[next_nodes] = (
            rank,
            next_nodes,
            nodes,
        )
        self._is_linked[removed_nodes], self._pair_ranks[removed_nodes] = (
            False,
            self._table.none,
        )
        prev_nodes = self._before[nodes]
        changed_nodes = np.concatenate(
            [prev_nodes[self._pair_ranks.take(prev_nodes) != rank], nodes],
            dtype=np.int32,
        )
        right = self.tokens.take(self._after.take(changed_nodes))
        self._enqueue(
            changed_nodes, self._table.merged(self.tokens.take(changed_nodes), right)
        )

    def _enqueue(self, nodes: np.ndarray, ranks: np.ndarray) -> None:
        self._pair_ranks[nodes] = ranks
        order = ranks.argsort(kind="stable")[
            : np.count_nonzero(ranks != self._table.none)
        ]
        if len(order):
            nodes, ranks = nodes[order], ranks[order]
            for start, end in pairwise(
                [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
            ):
                self._queue.push(ranks.item(start), nodes[start:end])

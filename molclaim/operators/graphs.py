"""Iterative algorithms on edge tables: connected components, greedy centres and PageRank.

Each iteration is materialized, so lineage stays short and losing an executor recomputes at most one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from molclaim.runtime.scratch import materialize, materialize_with_metrics
from molclaim.runtime.session import (
    TASK_ROWS,
    TILE_ROWS,
    create_empty_dataframe,
    default_partition_count,
)
from molclaim.runtime.shipping import ship_package

_BATCHES_PER_SPARSIFY_PASS = 100
# Initial PageRank share. Any value converges to the same solution; this one is close to it for a claims graph.
_TYPICAL_SHARE = 0.25


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` id of each ``node`` on an edge between distinct nodes ``a`` and ``b``.

    In each iteration, a task contracts the edges of a range of nodes to the node with the smallest hash. This
    shrinks any graph, including long chains, by a constant factor (Bögeholz, Brand and Todor 2020). The
    task count scales with the remaining edges, and a high-degree node's edges are split across tasks.
    """
    spark = edges.sparkSession
    ship_package(spark)
    sparsified = edges.select("a", "b").mapInArrow(
        _sparsify_edges, "a bigint, b bigint"
    )
    edges, (edge_count,) = materialize_with_metrics(sparsified, "count(*)")
    levels = []
    while edge_count:
        num_tasks = math.ceil(edge_count / TASK_ROWS.of(spark))
        directed = edges.union(edges.select("b", "a"))
        # The last iteration is only complete because a single task sees all remaining edges (at most ``TASK_ROWS``).
        directed = (
            directed.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else directed.repartition(1)
        )
        hashed = directed.selectExpr(
            "a",
            "b",
            *(
                f"xxhash64({len(levels)}, {endpoint}) AS {endpoint}_hash"
                for endpoint in "ab"
            ),
        )
        local_roots = hashed.mapInArrow(
            _contract_edges, "node bigint, component bigint, hash bigint"
        )
        levels.append(
            materialize(
                local_roots.groupBy("node").agg(
                    expr("min_by(component, hash) AS component")
                )
            )
        )
        if num_tasks == 1:
            break
        relabelled = edges.join(levels[-1].toDF("a", "new_a"), "a").join(
            levels[-1].toDF("b", "new_b"), "b"
        )
        relabelled = relabelled.selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges, (edge_count,) = materialize_with_metrics(
            relabelled.where("a < b").distinct(), "count(*)"
        )
    components = (
        levels.pop()
        if levels
        else create_empty_dataframe(spark, "node bigint, component bigint")
    )
    for level in reversed(levels):
        resolved = level.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = materialize(
            resolved.selectExpr("node", "nvl(final, component) AS component")
        )
    return components


def _sparsify_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace incoming edges with star graphs that preserve connectivity, to avoid materializing dense clusters."""
    for batch_group in batched(batches, _BATCHES_PER_SPARSIFY_PASS):
        nodes, endpoints = np.unique(
            np.concatenate(_columns(batch_group)), return_inverse=True
        )
        roots = nodes[_find_component_roots(len(nodes), endpoints.reshape(2, -1))]
        yield pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each source node ``a`` to the root of its component within the partition."""
    batches = list(batches)
    if not batches:
        return
    a, b, a_hash, b_hash = _columns(batches)
    hashes, first_indices, endpoints = np.unique(
        np.append(a_hash, b_hash), return_index=True, return_inverse=True
    )
    nodes = np.append(a, b)[first_indices]
    endpoints = endpoints.reshape(2, -1)
    sources = np.unique(endpoints[0])
    roots = _find_component_roots(len(nodes), endpoints)[sources]
    yield pa.record_batch(
        {"node": nodes[sources], "component": nodes[roots], "hash": hashes[roots]}
    )


def _columns(batches: Sequence[pa.RecordBatch]) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.Table.from_batches(batches).columns]


def _find_component_roots(node_count: int, endpoints: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's component, given a two-row array of zero-based edge endpoints."""
    parent = np.arange(node_count)
    while (is_unmerged := parent[endpoints[0]] != parent[endpoints[1]]).any():
        root_pairs = parent[endpoints[:, is_unmerged]]
        np.minimum.at(parent, root_pairs.max(axis=0), root_pairs.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def find_greedy_non_centres(edges: DataFrame) -> DataFrame:
    """Return the non-centre ``node`` ids, where each node in order becomes a centre unless a neighbour already is.

    Each edge has an ``earlier`` and a ``later`` node, ordered by ``later_rank``, then id. Each iteration
    range-partitions by that order, and a task resolves every node whose earlier neighbours' status it knows.
    Edges of resolved nodes are then dropped, which unblocks more nodes for the next iteration.
    """
    spark = edges.sparkSession
    ship_package(spark)
    edges, (edge_count,) = materialize_with_metrics(
        edges.select("later", "earlier", "later_rank"), "count(*)"
    )
    non_centres = create_empty_dataframe(spark, "node bigint")
    while edge_count:
        num_tasks = math.ceil(edge_count / TASK_ROWS.of(spark))
        blocked = edges.selectExpr("later AS earlier", "true AS is_blocked").distinct()
        flagged_edges = edges.join(blocked, "earlier", "left").select(
            *edges.columns, "is_blocked"
        )
        sorted_edges = flagged_edges.repartitionByRange(
            num_tasks, "later_rank", "later"
        ).sortWithinPartitions("later_rank", "later")
        centres = sorted_edges.mapInArrow(_find_local_centres, "earlier bigint")
        new_non_centres = materialize(
            edges.join(centres, "earlier", "left_semi").select("later").distinct()
        )
        non_centres = non_centres.union(new_non_centres)
        if num_tasks == 1:
            break
        edges = edges.join(new_non_centres, "later", "left_anti").join(
            new_non_centres.toDF("earlier"), "earlier", "left_anti"
        )
        edges, (edge_count,) = materialize_with_metrics(
            edges.select("later", "earlier", "later_rank"), "count(*)"
        )
    return non_centres


def _find_local_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the centres resolvable in this partition: nodes whose earlier neighbours, if any, are all non-centres."""
    is_centre: dict[int, bool] = {}
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for node, node_edges in groupby(rows, itemgetter(0)):
        # None marks a neighbour that must be resolved by another task or a later iteration.
        neighbour_states = {
            (
                is_centre.get(earlier)
                if is_blocked
                else is_centre.setdefault(earlier, True)
            )
            for _, earlier, _, is_blocked in node_edges
        }
        if True in neighbour_states or None not in neighbour_states:
            is_centre[node] = True not in neighbour_states
    yield pa.record_batch(
        {"earlier": pa.array(filter(is_centre.get, is_centre), pa.int64())}
    )


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``side`` (0 or 1), ``node``, ``degree`` and PageRank ``score`` for distinct undirected bipartite edges.

    A score is ``1 - damping`` plus ``damping`` times the sum of each neighbour's ``share`` (score per edge).
    Only side 1 keeps state: each iteration propagates its shares to side 0 and back, then updates them with
    the optimal momentum for this damping (Polyak 1964), which needs a third as many iterations as plain
    PageRank. It stops once the last step bounds the relative error of every score by ``tolerance``.
    """
    edges, (edge_count,) = materialize_with_metrics(
        edges.toDF("node_0", "node_1"), "count(*)"
    )
    sqrt_gap = math.sqrt(1 - damping**2)
    step_size = 4 / (1 + sqrt_gap) ** 2
    momentum = ((1 - sqrt_gap) / (1 + sqrt_gap)) ** 2
    edges_to_0, edges_to_1 = (
        _PartitionedEdges(edges, edge_count, f"node_{side}", f"node_{1 - side}")
        for side in (1, 0)
    )
    share_expr = f"({1 - damping}D + {damping}D * sum(received)) / count(received)"

    def compute_side_0_shares(state: DataFrame) -> DataFrame:
        return (
            edges_to_0.send(state)
            .groupBy("node")
            .agg(expr("count(*) AS degree"), expr(f"{share_expr} AS share"))
        )

    def compute_next_state(state: DataFrame) -> DataFrame:
        return (
            edges_to_1.send(compute_side_0_shares(state))
            .unionByName(
                state.select("node", "share", "moved"), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                expr("count(received) AS degree"),
                expr("max(share) AS old_share"),
                expr("max(moved) AS old_move"),
                expr(f"{share_expr} - max(share) AS step"),
            )
            .selectExpr(
                "*",
                f"{step_size}D * step + {momentum}D * old_move AS moved",
                "old_share + moved AS share",
            )
        )

    state = edges_to_0.degrees.selectExpr(
        "*", f"{1 - damping}D / degree + {_TYPICAL_SHARE}D AS share", "0D AS moved"
    )
    with closing(edges_to_0), closing(edges_to_1):
        error_bound, min_share = math.inf, 0
        while error_bound * (1 + tolerance) > tolerance * min_share:
            state, (max_step, min_share) = materialize_with_metrics(
                compute_next_state(state),
                "nvl(max(abs(step)), 0)",
                "nvl(min(old_share + step), 1)",
            )
            error_bound = max_step * damping**2 / (1 - damping**2)
        final_state = state.selectExpr("node", "degree", "old_share + step AS share")
        all_nodes = (
            compute_side_0_shares(final_state)
            .withColumn("side", lit(0))
            .union(final_state.withColumn("side", lit(1)))
        )
        return materialize(
            all_nodes.selectExpr("side", "node", "degree", "share * degree AS score")
        )


class _PartitionedEdges:
    """Edges partitioned by source once and persisted, so each iteration shuffles only the messages sent along them.

    A high-degree node's edges are salted into slices, and its share is replicated to each slice. A partition
    lost with its executor is recomputed from the materialized edges.
    """

    def __init__(self, edges: DataFrame, count: int, source_col: str, target_col: str):
        tile_rows = TILE_ROWS.of(edges.sparkSession)
        self._tasks = min(
            default_partition_count(edges.sparkSession), count // tile_rows + 2
        )
        self._slices = f"ceil(degree / {tile_rows})"
        directed = edges.selectExpr(f"{source_col} AS node", f"{target_col} AS target")
        self.degrees = materialize(
            directed.groupBy("node").agg(expr("count(*) AS degree"))
        )
        self._placed = (
            directed.join(self.degrees, "node")
            .selectExpr(
                "node", f"pmod(xxhash64(target), {self._slices}) AS slice", "target"
            )
            .repartition(self._tasks, "node", "slice")
            .persist()
        )

    def send(self, nodes: DataFrame) -> DataFrame:
        """Return each edge's target ``node`` and the share ``received`` from its source."""
        shares = nodes.selectExpr(
            "node", f"explode(sequence(0, {self._slices} - 1)) AS slice", "share"
        )
        copartitioned = shares.repartition(self._tasks, "node", "slice").hint(
            "shuffle_hash"
        )
        return self._placed.join(copartitioned, ["node", "slice"]).selectExpr(
            "target AS node", "share AS received"
        )

    def close(self) -> None:
        self._placed.unpersist()

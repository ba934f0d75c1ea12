"""Substructure search using an inverted index, a fingerprint screen and a final subgraph match.

A compound that contains a query has all of the query's paths, so each query is joined only to the
compounds that have its rarest path. The join also compares their ``screen`` bits, leaving few candidate
pairs to match in Python. Query tables too large to broadcast use a block nested-loop join instead.
With many queries, the pair count grows with both tables, so pairs are screened and matched in the same
task to avoid shuffling them.

Queries must have the ``SUBSTRUCTURE_QUERY`` properties; their other columns are passed through to the result.
A ``pattern`` shared by multiple queries is screened and matched only once.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from molclaim.functions.bit_vectors import as_matrix, is_subset_sql
from molclaim.functions.chemistry.subgraphs import Pattern
from molclaim.operators.blocks import compare_across
from molclaim.operators.molecules import SUBSTRUCTURE_INDEX, molecule_of
from molclaim.operators.skew import join_many_to_many
from molclaim.runtime.session import (
    TILE_ROWS,
    repartition_if_small,
    default_partition_count,
)
from molclaim.runtime.shipping import ship_package
from molclaim.runtime.sized import SizedTable

# Up to this many patterns, repartitioning the candidates is cheaper than repartitioning all compounds.
_SMALL_PATTERN_COUNT = 100
_COMPOUNDS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 1 << 16
_PATTERN_CACHE_MAX_CHARS = 1 << 16


def count_paths(compounds: DataFrame) -> DataFrame:
    """Return the ``count`` of compounds per ``path``. Counts are additive and affect only search performance."""
    return compounds.selectExpr("explode_outer(paths) AS path").groupBy("path").count()


def find_substructure_matches(
    queries: SizedTable, compounds: DataFrame, path_counts: DataFrame
) -> DataFrame:
    """Pair each query with the ``compound_id`` of every compound that contains it."""
    anchors = _build_anchors(queries, path_counts)
    indexed = compounds.select("compound_id", "smiles", *SUBSTRUCTURE_INDEX)
    ship_package(compounds.sparkSession)
    if not anchors.fits_broadcast:
        pairs = _screen_in_blocks(anchors, indexed, _match_batches)
    elif anchors.count > _SMALL_PATTERN_COUNT:
        candidates = _screen_compounds(anchors, indexed)
        pairs = candidates.mapInArrow(_match_batches, candidates.schema)
    else:
        pairs = filter_substructure_matches(
            _screen_compounds(anchors, indexed), anchors.count
        )
    return _join_to_queries(pairs, queries)


def screen_candidates(queries: SizedTable, summaries: DataFrame) -> DataFrame:
    """Pair each query with every ``compound_id`` whose summary has the query's paths.

    The result includes all true matches and may include a few false positives.
    """
    return _join_to_queries(
        _screen_compounds(_build_anchors(queries, count_paths(summaries)), summaries),
        queries,
    )


def _build_anchors(queries: SizedTable, path_counts: DataFrame) -> SizedTable:
    """Return each distinct ``pattern`` with its rarest ``path`` and required screen bits (``wanted``).

    Patterns are keyed by a digest during the path lookup to avoid shuffling their text and screen with every path.
    """
    hashed_queries = queries.rows.withColumn(
        "digest", expr("unhex(md5(string(struct(pattern, screen))))")
    )
    query_paths = hashed_queries.selectExpr("digest", "explode(paths) AS path")
    counts = (
        path_counts.join(query_paths, "path", "left_semi")
        .groupBy("path")
        .agg(expr("sum(count) AS count"))
    )
    rarest_paths = (
        query_paths.join(counts, "path", "left")
        .groupBy("digest")
        # A path has 31 bits, so this orders by count and then by path.
        .agg(expr("min_by(path, shiftleft(nvl(count, 0), 31) + path) AS path"))
        .join(
            hashed_queries.selectExpr(
                "digest", "pattern", "screen AS wanted"
            ).distinct(),
            "digest",
        )
        .select("pattern", "wanted", "path")
    )
    anchors = queries.select("pattern", wanted="screen").shrunk_to(rarest_paths)
    return anchors if anchors.fits_broadcast else SizedTable.write(rarest_paths)


def _screen_compounds(anchors: SizedTable, compounds: DataFrame) -> DataFrame:
    """Join each ``pattern`` to the compounds that have its rarest path and all of its screen bits."""
    if not anchors.fits_broadcast:
        return _screen_in_blocks(anchors, compounds)
    # Repartition the compounds before exploding them to one row per path.
    partitioned = (
        repartition_if_small(compounds)
        if anchors.count > _SMALL_PATTERN_COUNT
        else compounds
    )
    entries = partitioned.selectExpr("* EXCEPT (paths)", "explode_outer(paths) AS path")
    pairs = entries.join(anchors.for_join(), "path").where(
        is_subset_sql("wanted", "screen")
    )
    return pairs.drop("path", "wanted", "screen")


def _screen_in_blocks(
    anchors: SizedTable,
    compounds: DataFrame,
    batch_filter: Callable[[Iterator], Iterator] = iter,
) -> DataFrame:
    """Compute the same pairs as ``_screen_compounds`` using a block nested-loop join.

    A shuffle join on the path would duplicate a compound's screen for each of its paths.
    ``batch_filter`` is applied to the batches of pairs within the task that produces them.
    """
    passthrough_cols = compounds.drop(*SUBSTRUCTURE_INDEX).columns
    schema = compounds.selectExpr(*passthrough_cols, "string(NULL) AS pattern").schema

    def screen_block(
        anchor_batch: pa.RecordBatch, compound_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for i, j in _screen_pairs(anchor_batch, compound_batch):
            yield pa.record_batch(
                [
                    *compound_batch.select(passthrough_cols).take(j).columns,
                    anchor_batch["pattern"].take(i),
                ],
                schema.names,
            )

    return compare_across(
        anchors,
        compounds.where("screen IS NOT NULL"),
        lambda *blocks: batch_filter(screen_block(*blocks)),
        schema,
    )


def _screen_pairs(
    anchor_batch: pa.RecordBatch, compound_batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (anchor, compound) row indices where the compound has the anchor's ``path`` and ``wanted`` bits."""
    required_bits = as_matrix(anchor_batch["wanted"])
    screens = as_matrix(compound_batch["screen"])
    path_order = np.argsort(anchor_batch["path"].to_numpy())
    paths, starts, counts = np.unique(
        anchor_batch["path"].to_numpy()[path_order],
        return_index=True,
        return_counts=True,
    )
    for offset in range(0, len(compound_batch), _COMPOUNDS_PER_BATCH):
        path_lists = compound_batch["paths"].slice(offset, _COMPOUNDS_PER_BATCH)
        compound_paths = path_lists.flatten().to_numpy()
        compound_idx = path_lists.value_parent_indices().to_numpy() + offset
        path_idx = np.searchsorted(paths, compound_paths).clip(max=len(paths) - 1)
        is_anchor_path = paths[path_idx] == compound_paths
        compound_idx = compound_idx[is_anchor_path]
        path_idx = path_idx[is_anchor_path]
        bounds = np.append(0, np.cumsum(counts[path_idx]))
        for start in range(0, bounds[-1], _PAIRS_PER_BATCH):
            pair_idx = np.arange(start, min(start + _PAIRS_PER_BATCH, bounds[-1]))
            entry_idx = np.searchsorted(bounds, pair_idx, side="right") - 1
            i = path_order[starts[path_idx[entry_idx]] + pair_idx - bounds[entry_idx]]
            j = compound_idx[entry_idx]
            for word in range(required_bits.shape[1]):
                match_idx = np.flatnonzero(
                    required_bits[i, word] & ~screens[j, word] == 0
                )
                i, j = i[match_idx], j[match_idx]
            if len(i):
                yield i, j


def _join_to_queries(pairs: DataFrame, queries: SizedTable) -> DataFrame:
    projected_queries = queries.select(
        *(name for name in queries.rows.columns if name not in SUBSTRUCTURE_INDEX)
    )
    return join_many_to_many(
        pairs.select("pattern", "compound_id"),
        projected_queries,
        ["pattern"],
        costly=True,
    ).drop("pattern")


def filter_substructure_matches(pairs: DataFrame, max_patterns: int) -> DataFrame:
    """Keep the rows whose molecule ``smiles`` contains the molecule ``pattern``; both must be valid.

    Rows are partitioned by ``compound_id`` so that a task parses each molecule once. The key is salted if
    ``max_patterns``, the maximum number of rows per compound, exceeds the per-task limit.
    """
    spark = pairs.sparkSession
    ship_package(spark)
    salt = pmod(
        xxhash64("pattern"), lit(max(1, math.ceil(max_patterns / TILE_ROWS.of(spark))))
    )
    by_compound = pairs.repartition(
        default_partition_count(spark), "compound_id", salt
    ).sortWithinPartitions("smiles", "pattern")
    return by_compound.mapInArrow(_match_batches, pairs.schema)


def _match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the rows whose ``smiles`` contains their ``pattern``. Consecutive rows of a molecule share one parse."""
    parse_molecule = lru_cache(maxsize=1)(molecule_of)
    pattern_cache = _PatternCache()
    # Duplicates of a frequent molecule may not be adjacent, so cache recent match results.
    has_substructure = lru_cache(maxsize=4096)(
        lambda smiles, pattern: pattern_cache[pattern].occurs_in(parse_molecule(smiles))
    )
    for batch in batches:
        mask = map(
            has_substructure, batch["smiles"].to_pylist(), batch["pattern"].to_pylist()
        )
        yield batch.filter(pa.array(mask, pa.bool_()))


class _PatternCache:
    """LRU cache of ``Pattern`` objects, bounded by total text length because memory use grows with atom count."""

    def __init__(self) -> None:
        self._kept: OrderedDict[str, Pattern] = OrderedDict()
        self._characters = 0

    def __getitem__(self, text: str) -> Pattern:
        if text not in self._kept:
            while (
                self._kept and self._characters + len(text) > _PATTERN_CACHE_MAX_CHARS
            ):
                self._characters -= len(self._kept.popitem(last=False)[0])
            self._kept[text] = Pattern(molecule_of(text))
            self._characters += len(text)
        self._kept.move_to_end(text)
        return self._kept[text]

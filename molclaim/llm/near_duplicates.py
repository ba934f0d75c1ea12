"""Near-duplicate clustering with Order MinHash, verifying every edge by banded alignment.

Exact duplicates collapse into one node, and nodes that share a sketch key form a bucket. Clusters are built in three
stages: align nodes with their bucket centres, verify the best candidate edges between clusters and, only if one of
those is rejected, verify all remaining candidate pairs. Nodes already in the same cluster are not compared again, so
a large group of near duplicates costs about two alignments per document. Bucket sizes are not capped; large buckets
are split into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    nvl,
    size,
    struct,
)

from molclaim.llm.batches import iter_chunks, with_computed_columns
from molclaim.llm.bucket_screen import (
    BucketMember,
    build_max_spanning_forest,
    find_candidate_edges,
)
from molclaim.llm.order_minhash import OrderMinHash
from molclaim.llm.rows import row_key, text_digest, semi_join_keys, anti_join_keys
from molclaim.llm.words import Words, lower_case
from molclaim.operators.graphs import connected_components
from molclaim.operators.skew import prepare_lookup, join_many_to_many
from molclaim.runtime.scratch import materialize, materialize_with_metrics
from molclaim.runtime.session import (
    TILE_ROWS,
    create_empty_dataframe,
    repartition_if_small,
)
from molclaim.runtime.sized import SizedTable

_PAIRS_SCHEMA = "a bigint, b bigint"
# The centre of a bucket is the member whose keys are the most widely shared.
_CENTRALITY = "struct(centrality, digest, node)"
# The first stage is only a fast path. Later stages find any edges it misses.
_MAX_CENTRE_ATTEMPTS = 2


def duplicate_classes(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Cluster near duplicates transitively and return ``doc_id``, ``class_id`` and ``class_size`` for each row.

    ``class_id`` is the lowest ID in the cluster, and is null only if all of its IDs are null. Case and whitespace are
    normalised, so all null, empty and blank texts form one cluster. Texts are sketched and aligned without
    truncation. Repeated rows count as duplicates, and other columns are ignored.
    """
    doc_digests, clusters = _cluster_duplicates(docs, method)
    return doc_digests.join(clusters.for_join(), "digest", "left").selectExpr(
        "doc_id",
        "nvl(keeper.doc_id, doc_id) AS class_id",
        "nvl(class_size, 1) AS class_size",
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per ``duplicate_classes`` cluster, preserving all columns.

    The row with the lowest ID is kept, with nulls ordered last. Ties are broken by text digest, and arbitrarily if
    the digests also match.
    """
    doc_digests, clusters = _cluster_duplicates(docs, method)
    duplicates = (
        doc_digests.join(clusters.for_join(), "digest")
        .groupBy(struct("doc_id", "digest").alias("key"), "keeper")
        .count()
        .where("key != keeper OR count > 1")
    )
    duplicates = SizedTable.write(
        duplicates.selectExpr("key", "key = keeper AS is_kept")
    )
    retained_docs = anti_join_keys(docs, row_key(docs), duplicates.select("key"))
    repeated_keys = duplicates.where("is_kept").select("key")
    if repeated_keys.rows.isEmpty():
        return retained_docs
    return retained_docs.union(
        semi_join_keys(docs, row_key(docs), repeated_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _cluster_duplicates(
    docs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, SizedTable]:
    """Return each row's ``doc_id`` and ``digest``, and the ``keeper`` and ``class_size`` of digests with duplicates."""
    texts = docs.select("doc_id", text_digest(docs["text"]).alias("digest"), "text")

    def sketch_chunk(chunk: pa.Array) -> list[tuple]:
        return list(zip(*map(method.sketch, Words(chunk, lower_case).by_text())))

    sketches = materialize(
        with_computed_columns(
            repartition_if_small(texts),
            "text",
            sketch_chunk,
            "size int, keys array<bigint>, bitmap binary",
        )
    )
    nodes = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in ("size", "keys", "bitmap")),
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    candidate_nodes = SizedTable.write(
        _find_candidate_nodes(nodes.drop("doc_id", "copies"), method)
    )
    components = _find_verified_components(candidate_nodes, texts, method)

    members = nodes.join(components, "node", "left").where(
        "component IS NOT NULL OR copies > 1"
    )
    members = materialize(members.withColumn("component", nvl("component", "node")))
    cluster_summaries = members.groupBy("component").agg(
        expr(
            "min_by(struct(doc_id, digest), struct(doc_id IS NULL, doc_id, digest)) AS keeper"
        ),
        expr("sum(copies) AS class_size"),
    )
    clusters = members.join(prepare_lookup(cluster_summaries), "component").select(
        "digest", "keeper", "class_size"
    )
    return sketches.select("doc_id", "digest"), SizedTable.write(clusters)


def _find_candidate_nodes(nodes: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the nodes that share enough keys with other nodes, with their ``keys`` reduced by prefix filtering.

    Two nodes that share ``t`` keys still share one after each drops its ``t - 1`` most frequent keys. Those are the
    keys that boilerplate produces, so a shared passage alone does not put a text in a bucket.
    """
    postings = nodes.select("node", explode("keys").alias("key"))
    key_counts = prepare_lookup(postings.groupBy("key").count().where("count > 1"))
    min_shared_keys = method.least_shared_keys
    prefixes = (
        postings.join(key_counts, "key")
        .groupBy("node")
        .agg(
            expr("sort_array(collect_list(struct(count, key))).key AS keys"),
            expr("sum(floor(8 * log2(count))) AS centrality"),
        )
        .where(size("keys") >= min_shared_keys)
        .withColumn("keys", F.slice("keys", 1, size("keys") - min_shared_keys + 1))
    )
    return nodes.drop("keys").join(prepare_lookup(prefixes), "node")


def _find_verified_components(
    candidate_nodes: SizedTable, all_texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``node`` and ``component`` for each candidate node with at least one verified edge."""
    spark = all_texts.sparkSession
    if not candidate_nodes.count:
        return create_empty_dataframe(spark, "node bigint, component bigint")
    texts = all_texts.join(
        candidate_nodes.select("digest", "node").for_join(), "digest"
    )
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]))
    postings = candidate_nodes.rows.withColumn("key", explode("keys")).drop("keys")

    centres = prepare_lookup(
        postings.groupBy("key").agg(expr(f"max({_CENTRALITY}) AS centre"))
    )
    best_centres = expr(
        f"slice(sort_array(collect_set(centre), false).node, 1, {_MAX_CENTRE_ATTEMPTS}) AS centres"
    )
    centres_by_node = (
        postings.join(centres, "key")
        .where("node != centre.node")
        .groupBy("node")
        .agg(best_centres)
    )
    edges, _ = _verified(
        centres_by_node.selectExpr("explode(centres) AS a", "node AS b"), texts, method
    )
    components = connected_components(edges)
    for best_only in (True, False):
        new_edges, num_rejected = _verified(
            _find_candidate_pairs(candidate_nodes.rows, components, method, best_only),
            texts,
            method,
        )
        edges = edges.union(new_edges)
        components = connected_components(edges)
        if not num_rejected:
            break
    return components


def _find_candidate_pairs(
    candidate_nodes: DataFrame,
    components: DataFrame,
    method: OrderMinHash,
    best_only: bool,
) -> DataFrame:
    """Return pairs of nodes in the same bucket but different clusters that pass the length and bitmap filters."""
    clustered_nodes = candidate_nodes.join(components, "node", "left").withColumn(
        "component", nvl("component", "node")
    )
    postings = materialize(clustered_nodes).withColumn("key", explode("keys"))
    tile_rows = TILE_ROWS.of(candidate_nodes.sparkSession)
    bucket_stats = (
        postings.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            expr("max_by(component, struct(count, component)) AS main"),
            expr(f"ceil((sum(count) - max(count)) / {tile_rows}) AS left_slices"),
            expr(f"ceil(sum(count) / {tile_rows}) AS right_slices"),
        )
    )
    # Tile each bucket's self-join. All members go on the right side; those outside its largest cluster also go on the left.
    members = postings.join(
        prepare_lookup(bucket_stats.where("left_slices > 0")), "key"
    ).selectExpr(
        "*",
        "if(component = main, -1, pmod(xxhash64(node), left_slices)) AS own_left",
        "pmod(xxhash64(node), right_slices) AS own_right",
    )
    tile_ids_expr = """array_union(
        sequence(own_right, left_slices * right_slices - 1, right_slices),
        if(own_left < 0, array(), sequence(own_left * right_slices, (own_left + 1) * right_slices - 1)))"""
    side_exprs = (
        "tile div right_slices = own_left AS is_left",
        "tile % right_slices = own_right AS is_right",
    )
    tiled_members = members.selectExpr(
        "*", f"explode({tile_ids_expr}) AS tile"
    ).selectExpr("key", "tile", *side_exprs, *BucketMember._fields)

    def find_tile_pairs(entries: Iterator[tuple]) -> Iterator[list[int]]:
        tagged_members = [
            (is_left, is_right, BucketMember(*member))
            for _, _, is_left, is_right, *member in entries
        ]
        left, right = (
            [row[-1] for row in tagged_members if row[side]] for side in (0, 1)
        )
        edge_batches = find_candidate_edges(left, right, method)
        return chain.from_iterable(
            edges["nodes"].tolist()
            for edges in (
                [build_max_spanning_forest(edge_batches)] if best_only else edge_batches
            )
        )

    def find_partition_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_tile = groupby(
            (row for batch in batches for row in zip(*batch.to_pydict().values())),
            itemgetter(0, 1),
        )
        for pairs in batched(
            (
                sorted(pair)
                for _, entries in by_tile
                for pair in find_tile_pairs(entries)
            ),
            10_000,
        ):
            yield pa.record_batch(dict(zip("ab", zip(*pairs))))

    return (
        tiled_members.repartition("key", "tile")
        .sortWithinPartitions("key", "tile")
        .mapInArrow(find_partition_pairs, _PAIRS_SCHEMA)
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, int]:
    """Return the pairs that pass full-text alignment and the number of rejected pairs.

    The two sides are joined on the pair, so a bucket centre does not become a hot key.
    """
    pairs = SizedTable.write(candidates.distinct())
    if not pairs.count:
        return pairs.rows, 0
    left_texts, right_texts = (
        join_many_to_many(texts.toDF(endpoint, f"{endpoint}_text"), pairs, [endpoint])
        for endpoint in "ab"
    )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "b_text"):
            shingles_by_side = (
                map(method.shingles, Words(chunk[text_col], lower_case).by_text())
                for text_col in ("a_text", "b_text")
            )
            yield chunk.select(["a", "b"]).filter(
                list(map(method.are_alike, *shingles_by_side))
            )

    edges, (num_verified,) = materialize_with_metrics(
        left_texts.join(right_texts, ["a", "b"]).mapInArrow(
            filter_similar_pairs, _PAIRS_SCHEMA
        ),
        "count(*)",
    )
    return edges, pairs.count - num_verified

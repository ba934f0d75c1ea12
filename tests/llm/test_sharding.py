import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import lit, spark_partition_id

from molclaim.llm import queries
from molclaim.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    find_moved_records,
    shard_for_key,
    write_shards,
)
from molclaim.runtime.session import TASK_ROWS
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS, read_sample_rows
from tests.support import assert_same_rows, create_dataframe, table_to_rows


def reference_shard(key, weights):
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)

    def rendezvous_score(shard):
        hash_bits = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed) >> 12
        return -weights[shard] / math.log((hash_bits + 0.5) / 2**52)

    return max(weights, key=rendezvous_score)


def assert_contiguous_slots(assignments):
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shard_sizes_match_weights_and_slots_are_contiguous(session):
    weights = {0: 1, 5: 2, 9: 0.5, 70: 4.5}
    assignments = table_to_rows(
        assign_shards(session.range(40_000).toDF("doc_id"), weights), "shard", "slot"
    )
    assert_contiguous_slots(assignments)
    expected = {shard: 5_000 * weight for shard, weight in weights.items()}
    assert Counter(shard for shard, _ in assignments) == pytest.approx(
        expected, rel=0.06
    )


def test_slot_assignment_spreads_hot_keys_across_tasks(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.setting, 40)
    session.conf.set("spark.sql.adaptive.enabled", False)
    records = session.range(1500).selectExpr(
        "array(NULL, 7, id)[int(id % 3)] AS doc_id", "id AS `a.b`", "0 AS tie"
    )
    sharded = (
        assign_shards(records, uniform_shard_weights(3))
        .withColumn("task", spark_partition_id())
        .toArrow()
    )
    expected = [
        (*row, reference_shard(row[0], uniform_shard_weights(3)))
        for row in table_to_rows(records)
    ]
    assert_same_rows(table_to_rows(sharded, *records.columns, "shard"), expected)
    assert_contiguous_slots(table_to_rows(sharded, "shard", "slot"))
    for hot_key in (None, 7):
        slots, tasks = zip(
            *(
                row
                for doc_id, *row in table_to_rows(sharded, "doc_id", "slot", "task")
                if doc_id == hot_key
            )
        )
        assert max(slots) - min(slots) + 1 == len(slots) == 500
        assert len(set(tasks)) > 1


def test_resharding_only_moves_records_to_or_from_changed_shard(spark):
    records = spark.range(20_000).toDF("doc_id")
    old_weights = uniform_shard_weights(9)
    weights_without_shard_3 = {shard: 1 for shard in old_weights if shard != 3}
    for new_weights, shard_col, shard, moved_fraction in (
        (uniform_shard_weights(10), "new_shard", 9, 1 / 10),
        (weights_without_shard_3, "old_shard", 3, 1 / 9),
        (old_weights | {4: 2}, "new_shard", 4, 2 / 10 - 1 / 9),
    ):
        assert Counter(
            table_to_rows(
                find_moved_records(records, old_weights, new_weights), shard_col
            )
        ) == {(shard,): pytest.approx(20_000 * moved_fraction, rel=0.1)}


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs = create_dataframe(spark, EDGE_CASE_ROWS, DOCS_SCHEMA).selectExpr(
        "*", "'x' AS shard", "1 AS record", "2 AS `order`", "3 AS `a.b`"
    )
    sharded = assign_shards(docs, uniform_shard_weights(3))
    assert sharded.columns == [*docs.columns, "slot"]
    expected = [
        (doc_id, text, reference_shard(doc_id, uniform_shard_weights(3)), 1, 2, 3)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(table_to_rows(sharded.drop("slot")), expected)
    assert_contiguous_slots(table_to_rows(sharded, "shard", "slot"))
    assert assign_shards(
        create_dataframe(spark, [], DOCS_SCHEMA), uniform_shard_weights(3)
    ).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: math.nan}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        shard_for_key(lit(1), weights)


def test_written_shards_contain_all_records(spark, tmp_path):
    write_shards(
        spark.range(300).toDF("doc_id"),
        str(tmp_path / "shards"),
        uniform_shard_weights(4),
    )
    output_df = spark.read.parquet(str(tmp_path / "shards"))
    expected = [
        (doc_id, reference_shard(doc_id, uniform_shard_weights(4)))
        for doc_id in range(300)
    ]
    assert_same_rows(table_to_rows(output_df, "doc_id", "shard"), expected)


def test_manifest_query(spark, data_root):
    manifest = queries.rendezvous_shards(spark, f"{data_root}/sf0.01").toArrow()
    encoded_docs = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows(data_root, "documents", "doc_id", "text")
    ]
    expected = [
        (
            doc_id,
            len(payload) + 8,
            zlib.crc32(payload),
            "key",
            *(
                reference_shard(doc_id, uniform_shard_weights(num_shards))
                for num_shards in (24, 25)
            ),
        )
        for doc_id, payload in encoded_docs
    ]
    assert_same_rows(table_to_rows(manifest.drop_columns("slot")), expected)
    assert_contiguous_slots(table_to_rows(manifest, "shard", "slot"))

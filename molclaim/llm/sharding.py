"""Weighted rendezvous sharding (Thaler and Ravishankar 1998; Schindelhauer and Schomaker 2005).

Each key is assigned to the highest-scoring shard, where the score depends only on the key, the shard and its
weight. Adding, removing or reweighting a shard therefore moves records only into or out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from molclaim.operators.ordering import with_row_number
from molclaim.runtime.session import TASK_ROWS
from molclaim.runtime.sized import SizedTable

# Slots are numbered within 2 ** _RANGE_BITS hash ranges per shard, so no task has to process a whole shard.
_RANGE_BITS = 12
_RANGE_COLUMNS = ["shard", "range"]


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Map a key to a shard with probability proportional to the shard's weight. Keys are hashed as strings."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / float(1 << 52)
        return struct((-weight / ln(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(
        zip_with(
            lit(list(weights)), lit(list(map(float, weights.values()))), score_shard
        )
    )["shard"]


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by key hash.

    Assignment depends only on the key, never on the text. Records with equal or null keys share a shard and get
    adjacent slots in unspecified order; hot keys are numbered across multiple tasks. Existing ``shard`` and ``slot``
    columns are replaced; others are preserved.
    """
    key_hash = xxhash64(records[key].cast("string"))
    sharded = records.select(
        struct("*").alias("record"),
        shard_for_key(records[key], weights).alias("shard"),
        key_hash.alias("order"),
        shiftright(key_hash, 64 - _RANGE_BITS).alias("range"),
    )
    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    ranges = SizedTable.write(
        sharded.groupBy(*_RANGE_COLUMNS).count().withColumn("offset", range_offset)
    )
    numbered = _with_range_positions(sharded, ranges, col("record")[key])
    record = (
        col("record")
        .withField("shard", col("shard"))
        .withField("slot", expr("offset + position - 1"))
    )
    return numbered.select(record.alias("record")).select("record.*")


def _with_range_positions(
    sharded: DataFrame, ranges: SizedTable, key: Column
) -> DataFrame:
    """Add each row's range ``offset`` and ``position`` in the range. Ranges skewed by hot keys are split across tasks."""
    rows = sharded.join(ranges.for_join(), _RANGE_COLUMNS, "left")
    is_skewed = f"count > {TASK_ROWS.of(sharded.sparkSession)}"
    position = row_number().over(
        Window.partitionBy(*_RANGE_COLUMNS).orderBy("order", key)
    )
    if ranges.rows.where(is_skewed).isEmpty():
        return rows.withColumn("position", position)
    skewed = rows.where(is_skewed).withColumn(
        "tie", struct(key.alias("key"), monotonically_increasing_id())
    )
    numbered_skewed = with_row_number(
        skewed, "position", _RANGE_COLUMNS, ["order", "tie"]
    ).drop("tie")
    return (
        rows.where(f"NOT {is_skewed}")
        .withColumn("position", position)
        .unionByName(numbered_skewed)
    )


def find_moved_records(
    records: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the records that resharding would move, with ``old_shard`` and ``new_shard``. Requires no shuffle."""
    shard_columns = {
        "old_shard": shard_for_key(records[key], old_weights),
        "new_shard": shard_for_key(records[key], new_weights),
    }
    return records.withColumns(shard_columns).where("old_shard != new_shard")


def write_shards(
    records: DataFrame, path: str, weights: Mapping[int, float], key: str = "doc_id"
) -> None:
    """Write the records with their slots to a new Parquet table partitioned by ``shard``."""
    sharded = assign_shards(records, weights, key).hint("rebalance", "shard")
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )

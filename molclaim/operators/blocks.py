"""Block nested-loop comparison of two large tables, for rows with too many join keys to replicate per key.

Both tables are split into blocks of about ``BLOCK_ROWS`` rows, and each pair of blocks runs as one task. The task
buffers its left block and streams the right one, so its memory use does not grow with the tables. A row is shuffled
once per block of the other table, and the keys are matched inside the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull
from pyspark.sql.types import StructType

from molclaim.runtime.session import BLOCK_ROWS, default_partition_count
from molclaim.runtime.shipping import ship_package
from molclaim.runtime.sized import SizedTable

# Takes non-empty left and right batches and yields the results for all of their row pairs.
Comparison = Callable[[pa.RecordBatch, pa.RecordBatch], Iterator[pa.RecordBatch]]

# A comparison builds indexes several times larger than its input, so blocks are passed in chunks of about this size.
_CHUNK_ROWS = 40_000


def compare_across(
    left: SizedTable, right: DataFrame, compare: Comparison, schema: StructType
) -> DataFrame:
    """Apply ``compare`` to batches covering each left-right row pair exactly once. ``right`` is read twice."""
    spark = right.sparkSession
    block_rows = BLOCK_ROWS.of(spark)
    num_left_blocks = max(math.ceil(left.count / block_rows), 1)
    num_right_blocks = max(
        math.ceil(right.count() / block_rows),
        math.ceil(default_partition_count(spark) / num_left_blocks),
    )
    buffered = _replicate_across_blocks(
        left.rows, num_left_blocks, num_right_blocks
    ).selectExpr(f"own * {num_right_blocks} + other AS task", "row AS held")
    streamed = _replicate_across_blocks(
        right, num_right_blocks, num_left_blocks
    ).selectExpr(f"other * {num_right_blocks} + own AS task", "row AS streamed")
    return _compare_in_tasks(
        buffered, streamed, num_left_blocks * num_right_blocks, compare, schema
    )


def compare_within(
    table: SizedTable, compare: Comparison, schema: StructType
) -> DataFrame:
    """Self-join variant of ``compare_across``. Each task compares two blocks in both directions."""
    spark = table.rows.sparkSession
    num_blocks = max(
        math.ceil(table.count / BLOCK_ROWS.of(spark)),
        math.ceil(math.sqrt(2 * default_partition_count(spark))),
    )
    task_id = expr(
        "greatest(own, other) * (greatest(own, other) + 1L) div 2 + least(own, other)"
    )
    replicated = _replicate_across_blocks(
        table.rows, num_blocks, num_blocks
    ).withColumn("task", task_id)
    buffered = replicated.where("own >= other").selectExpr("task", "row AS held")
    streamed = replicated.where("own <= other").selectExpr(
        "task", "struct(row.*, own < other AS is_apart) AS streamed"
    )

    def compare_both_directions(
        left: pa.RecordBatch, right: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        yield from compare(left, right)
        if right["is_apart"][0].as_py():
            yield from compare(right, left)

    return _compare_in_tasks(
        buffered,
        streamed,
        num_blocks * (num_blocks + 1) // 2,
        compare_both_directions,
        schema,
    )


def _replicate_across_blocks(
    df: DataFrame, num_blocks: int, num_other_blocks: int
) -> DataFrame:
    """Hash each ``row`` to its ``own`` block and replicate it once per ``other`` block."""
    bucketed = df.selectExpr(
        "struct(*) AS row", f"int(pmod(xxhash64(*), {num_blocks})) AS own"
    )
    return bucketed.selectExpr(
        "*", f"explode(sequence(0, {num_other_blocks - 1})) AS other"
    )


def _compare_in_tasks(
    buffered: DataFrame,
    streamed: DataFrame,
    num_tasks: int,
    compare: Comparison,
    schema: StructType,
) -> DataFrame:
    """Assign each ``task`` its own partition and compare the buffered and streamed rows within it."""
    ship_package(buffered.sparkSession)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for left, right in _iter_chunk_pairs(batches):
            yield from compare(left, right)

    partitioned = buffered.unionByName(
        streamed, allowMissingColumns=True
    ).repartitionById(num_tasks, col("task").cast("int"))
    return partitioned.sortWithinPartitions(isnull("held")).mapInArrow(
        compare_partition, schema
    )


def _iter_chunk_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield every pair of a ``held`` chunk and a ``streamed`` chunk. The ``held`` rows must arrive first."""
    buffered_chunks = []
    for side, chunk in _rechunk_by_side(batches):
        if side == "held":
            buffered_chunks.append(chunk)
        else:
            yield from ((left, chunk) for left in buffered_chunks)


def _rechunk_by_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Yield ``(side, chunk)`` tuples with about ``_CHUNK_ROWS`` rows per chunk."""
    parts = (
        (side, batch[side].drop_null())
        for batch in batches
        for side in ("held", "streamed")
    )
    for side, side_parts in groupby(
        ((side, rows) for side, rows in parts if len(rows)), itemgetter(0)
    ):
        pending = []
        for _, rows in side_parts:
            pending.append(pa.RecordBatch.from_struct_array(rows))
            if sum(map(len, pending)) >= _CHUNK_ROWS:
                chunk, pending = pa.concat_batches(pending), []
                yield side, chunk
        if pending:
            yield side, pa.concat_batches(pending)

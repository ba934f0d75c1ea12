"""Skew-tolerant window operations: row numbers, running sums and lag over groups of any size.

A window function processes each group in a single task, so a plain window is used only when every group
fits in one. Otherwise the rows are range-partitioned into slices, the window runs per slice, and one
aggregate row per group and slice propagates the result across slice boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from molclaim.runtime.scratch import materialize, materialize_with_metrics
from molclaim.runtime.session import TASK_ROWS, default_partition_count


def with_row_number(
    df: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Number each group's rows from 1. Throughout this module, keys must be non-null and ``order_by`` have no ties."""
    return with_running_sums(df, {name: lit(1)}, keys, order_by)


def with_running_sums(
    df: DataFrame, sums: dict[str, Column], keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each named expression in ``sums``."""
    df, is_sliced = _assign_range_slices(df, keys, order_by)
    slice_keys = [*keys, "slice_no"]
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    if not is_sliced:
        return df.withColumns(
            {name: F.sum(value).over(running_window) for name, value in sums.items()}
        ).drop("slice_no")
    offset_window = Window.partitionBy(*keys).orderBy("slice_no")
    offsets = (
        df.groupBy(*slice_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *slice_keys,
            struct(
                *((F.sum(n).over(offset_window) - col(n)).alias(n) for n in sums)
            ).alias("carried"),
        )
    )
    totals = {
        name: F.sum(value).over(running_window) + col(f"carried.{name}")
        for name, value in sums.items()
    }
    return df.join(offsets, slice_keys).withColumns(totals).drop("slice_no", "carried")


def with_lag(
    df: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the previous row's ``value``, or null on a group's first row. ``value`` must never be null."""
    df, is_sliced = _assign_range_slices(df, keys, order_by)
    slice_keys = [*keys, "slice_no"]
    previous = lag(value).over(Window.partitionBy(*slice_keys).orderBy(*order_by))
    if not is_sliced:
        return df.withColumn(name, previous).drop("slice_no")
    boundaries = (
        df.groupBy(*slice_keys)
        .agg(max_by(value, struct(*order_by)).alias("carried"))
        .withColumn(
            "carried",
            lag("carried").over(Window.partitionBy(*keys).orderBy("slice_no")),
        )
    )
    return (
        df.join(boundaries, slice_keys)
        .withColumn(name, coalesce(previous, "carried"))
        .drop("slice_no", "carried")
    )


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the rows with a ``slice_no`` that follows the sort order, and whether there are multiple slices."""
    spark = df.sparkSession
    task_rows = TASK_ROWS.of(spark)
    df, (count,) = materialize_with_metrics(df, "count(*)")
    if (
        count <= task_rows
        or df.groupBy(*keys).count().where(col("count") > task_rows).isEmpty()
    ):
        return df.withColumn("slice_no", lit(0)), False
    partitioned = df.repartitionByRange(
        max(default_partition_count(spark), math.ceil(count / task_rows)),
        *keys,
        *order_by,
    )
    # Range boundaries come from a random sample, so materialize to keep them stable across reads.
    return materialize(partitioned.withColumn("slice_no", spark_partition_id())), True

"""Session setup, size thresholds for plan selection, and concurrent execution of independent actions."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


class PlanThreshold(NamedTuple):
    """A size threshold above which an operator switches execution plan. It never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum broadcast size, maximum group size per task, and rows per side of a tile in a tiled join.
BROADCAST_BYTES = PlanThreshold("spark.molclaim.broadcastBytes", 64 << 20)
TASK_ROWS = PlanThreshold("spark.molclaim.taskRows", 1_000_000)
TILE_ROWS = PlanThreshold("spark.molclaim.tileRows", 20_000)
# Rows per side of a block when comparing two large molecule tables.
BLOCK_ROWS = PlanThreshold("spark.molclaim.blockRows", 200_000)

# Spark automatically divides larger files into input splits of this size.
_SPLIT_BYTES = 128 << 20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join even when a downstream aggregation could have reused its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Loads and searches compile more classes than the default codegen cache holds, and streaming jobs rerun them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("molclaim").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on the same machine as the driver."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage on small data, which AQE would coalesce to one partition.

    Uses one per core on a single machine. A cluster may scale up, so it uses the shuffle partition count if higher.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_machine(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions", "1")))
    )


def partition_count_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return ``default_partition_count``, increased if needed to stay within ``TASK_ROWS`` rows per task."""
    return max(
        default_partition_count(spark), math.ceil(row_count / TASK_ROWS.of(spark))
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it comes from a few small files. Large inputs already have enough partitions."""
    partition_count = default_partition_count(df.sparkSession)
    # Count in the JVM, since ``DataFrame.inputFiles`` would fetch the names one by one.
    file_count = len(df._jdf.inputFiles())
    is_large = (
        file_count >= partition_count
        or file_count
        and _estimate_input_bytes(df) >= partition_count * _SPLIT_BYTES
    )
    return df if is_large else df.repartition(partition_count)


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.relation().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any plan."""
    return spark.sql(
        f"SELECT CAST(NULL AS struct<{schema}>) AS columns WHERE false"
    ).select("columns.*")

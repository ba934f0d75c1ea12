"""Scratch storage for intermediate results, in the shared folder configured by ``spark.checkpoint.dir``.

A materialized table survives executor loss, truncates lineage in iterative jobs, and can report metrics on write.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from molclaim.runtime.folders import Folder
from molclaim.runtime.session import is_single_machine

_lock = threading.Lock()
_application_folders: dict[tuple[SparkContext, str], Folder] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. If none is set, only single-machine sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="molclaim-"))
    return sc.getCheckpointDir()


def get_application_folder(spark: SparkSession) -> Folder:
    """Return this application's checkpoint subfolder, which is deleted on application exit."""
    with _lock:
        path = get_checkpoint_folder(spark)
        cache_key = spark.sparkContext, path
        if cache_key not in _application_folders:
            checkpoint_folder = Folder(spark, path)
            _application_folders[cache_key] = Folder(
                spark, checkpoint_folder / checkpoint_folder.temporary("molclaim")
            )
        return _application_folders[cache_key]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit so they do not accumulate in long-running jobs."""
    folder = get_application_folder(spark)
    with folder.workspace("scope") as name:
        token = _scope.set(folder / name)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path, cleaned up when the current ``scratch_scope`` exits or otherwise on application exit."""
    return f"{_scope.get() or get_application_folder(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using ``target_session`` if given."""
    path = new_scratch_path(df.sparkSession)
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *agg_exprs: str) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with the values of the SQL aggregates observed during the write."""
    observation = Observation()
    metrics = (expr(f"{agg_expr} AS value_{i}") for i, agg_expr in enumerate(agg_exprs))
    materialized_df = materialize(df.observe(observation, *metrics))
    return materialized_df, list(observation.get.values())

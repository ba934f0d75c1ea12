"""Helpers for starting streaming queries that publish each micro-batch exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from molclaim.model import INPUT_SCHEMAS
from molclaim.runtime.folders import Folder
from molclaim.runtime.scratch import materialize, scratch_scope
from molclaim.runtime.shipping import ship_package
from molclaim.sources.snapshots import SnapshotDraft, open_snapshot

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_table(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    bytes_per_batch: int = 256 << 30,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` and its subfolders using the table's declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name]).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(landing_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Pass new or updated rows to ``process_batch`` at trigger interval ``every``, or until caught up if unset.

    Late rows are never dropped, so state grows with the number of keys. The state store defaults to RocksDB
    unless the session configures a provider.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream_df.sparkSession):
            process_batch(batch_df, batch_id)

    # Ship the package up front: files added inside a batch are visible only to that stream's session.
    ship_package(stream_df.sparkSession)
    stream_df.sparkSession.conf.set(
        _STATE_STORE_PROVIDER_KEY,
        stream_df.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER),
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch_with_cleanup).trigger(**trigger).start()


def publish_batches(
    stream_df: DataFrame,
    out_dir: str,
    write_batch: Callable[[DataFrame, SnapshotDraft], None],
    every: str | None,
) -> StreamingQuery:
    """Publish each batch through ``write_batch`` to the tables in ``out_dir``, which also holds the checkpoint.

    Tables are committed together with the batch ID. When Spark replays an unfinished batch after a
    restart, the batch is skipped if it was already published and rewritten from scratch otherwise.
    """
    spark = stream_df.sparkSession
    checkpoint = Folder(spark, f"{out_dir}/progress")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot = open_snapshot(spark, out_dir)
        stream_id = json.loads(checkpoint.read("metadata"))["id"]
        if snapshot.notes.get("stream", stream_id) != stream_id:
            raise ValueError(
                f"the tables in {out_dir} were written by a stream whose progress is lost"
            )
        if batch_id <= snapshot.notes.get("batch", -1):
            # Consume the replayed batch anyway, because streaming state only advances when a batch is read.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = snapshot.draft()
        write_batch(batch_df, draft)
        draft.publish(stream=stream_id, batch=batch_id)

    return start_foreach_batch(stream_df, checkpoint.path, process_batch, every)


def publish_updates(
    aggregate_df: DataFrame,
    out_dir: str,
    table_name: str,
    keys: Sequence[str],
    every: str | None,
) -> StreamingQuery:
    """Keep a published table in sync with a streaming aggregate by upserting each batch's changed rows."""

    def upsert_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        draft.add(table_name, materialize(batch_df), keys=keys)

    return publish_batches(aggregate_df, out_dir, upsert_batch, every)

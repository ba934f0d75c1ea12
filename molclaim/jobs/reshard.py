"""Split oversized feed files into shards so that later loads can read them in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from molclaim.operators.skew import prepare_lookup
from molclaim.runtime.folders import Folder
from molclaim.sources.feed_files import (
    compute_file_checksums,
    number_lines,
    part_name,
    scan_feed_text,
    shard_name,
    unsplit_file_name,
    write_feed_text,
)
from molclaim.sources.snapshots import open_snapshot

SHARD_LINES = 25_000_000
_LAYOUT_NOTE, _INPUT_RECORD = "_layout", "_inputs"


def reshard_feed(
    spark: SparkSession,
    feed_dir: str,
    shard_dir: str,
    shard_lines: int = SHARD_LINES,
    *,
    as_parts: bool = False,
) -> DataFrame:
    """Split each feed file into consecutive shards of ``shard_lines`` unmodified lines, leaving the inputs in place.

    The loader treats each shard as a separate file, so later shards override earlier ones. With ``as_parts``,
    shards are named as parts and load exactly like the original file. Each shard is written atomically, so an
    interrupted job can be completed by rerunning it. A file that has changed since it was sharded into
    this directory is rejected, because its stale shards would remain.
    Returns the ``file_name``, ``shard_no`` and ``shard_name`` of every shard.
    """
    if shard_lines < 1:
        raise ValueError("a shard must hold at least one line")
    _ensure_folder_layout(
        Folder(spark, shard_dir),
        f"{'parts' if as_parts else 'shards'} of {shard_lines} lines",
    )
    lines, sources = number_lines(scan_feed_text(spark, feed_dir))
    _record_input_checksums(compute_file_checksums(lines), shard_dir)
    lines = lines.withColumn(
        "shard_no", expr(f"int((line_no - 1) div {shard_lines}) + 1")
    )
    if as_parts:
        part_counts = sources.groupBy("file_name").agg(
            expr(f"(sum(lines) - 1) div {shard_lines} + 1 AS parts")
        )
        lines = lines.join(prepare_lookup(part_counts), "file_name")
    output_name = (
        part_name("file_name", "shard_no", "parts")
        if as_parts
        else shard_name("file_name", "shard_no")
    )
    write_feed_text(
        lines, shard_dir, output_name if as_parts else unsplit_file_name(output_name)
    )
    return (
        lines.drop("line_no", "text")
        .distinct()
        .select("file_name", "shard_no", output_name.alias("shard_name"))
    )


def _ensure_folder_layout(folder: Folder, layout: str) -> None:
    """Record or validate the directory's shard layout. Mixing layouts would duplicate lines."""
    if not folder.has(_LAYOUT_NOTE):
        if folder.find("[^_.]*"):
            raise ValueError(f"{folder.path} holds files that are no shards")
        folder.create(_LAYOUT_NOTE, layout.encode())
    elif (existing_layout := folder.read(_LAYOUT_NOTE).decode()) != layout:
        raise ValueError(f"{folder.path} holds {existing_layout}")


def _record_input_checksums(checksums: DataFrame, shard_dir: str) -> None:
    """Record input checksums before any shard is written, raising if a previously recorded file has changed."""
    snapshot = open_snapshot(checksums.sparkSession, f"{shard_dir}/{_INPUT_RECORD}")
    if snapshot.version:
        joined_df = checksums.join(
            snapshot.table("files").toDF("file_name", "earlier"), "file_name"
        )
        if mismatch := joined_df.where("checksum != earlier").first():
            raise ValueError(
                f"{mismatch.file_name} has changed since it was cut into {shard_dir}; use a new folder"
            )
    draft = snapshot.draft()
    draft.add("files", checksums, keys=["file_name"])
    draft.publish()


def summarize_files(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return each feed file's ``lines`` and ``characters`` counts, with its ``first_line`` and ``last_line``."""
    lines, _ = number_lines(scan_feed_text(spark, feed_dir))
    return lines.groupBy("file_name").agg(
        expr("count(*) AS lines"),
        expr("sum(len(text)) AS characters"),
        expr("min_by(text, line_no) AS first_line"),
        expr("max_by(text, line_no) AS last_line"),
    )

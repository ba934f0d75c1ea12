"""Queries that read, clean, reshard and profile the raw feed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molclaim.jobs.reshard import SHARD_LINES, reshard_feed, summarize_files
from molclaim.model import FEED_FIELDS
from molclaim.operators import feed_quality, sketches
from molclaim.operators.feed import clean_lines, get_quarantined_lines
from molclaim.plans.common import (
    resolve_output_folder,
    published,
    read_clean_lines,
    read_ordered_lines,
    restore_feed_files,
    stage_feed,
)
from molclaim.sources.feed_files import read_feed_files
from molclaim.sources.tables import read_table


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to gzip files and read every line back with its file sequence and line position."""
    lines = read_feed_files(spark, restore_feed_files(spark, data_dir, in_parts=False))
    return lines.selectExpr(
        "file_name", "line_no AS line_pos", "file_seq", *FEED_FIELDS
    )


def feed_reshard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the feed files into shards (at least four for the longest file) and summarize each written shard."""
    max_line_count = (
        read_table(spark, data_dir, "mention_feed")
        .groupBy("file_name")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    shard_lines = min(SHARD_LINES, math.ceil((max_line_count or 1) / 4))
    shard_dir = resolve_output_folder(spark, out_dir)
    shards = reshard_feed(
        spark,
        restore_feed_files(spark, data_dir, in_parts=False),
        shard_dir,
        shard_lines,
    )
    shard_stats = summarize_files(spark, shard_dir).withColumnRenamed(
        "file_name", "shard_name"
    )
    return shards.join(shard_stats, "shard_name").select(
        "file_name", "shard_no", *shard_stats.columns
    )


def feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the well-formed US patent lines with typed columns."""
    return read_ordered_lines(spark, data_dir).drop("landed_at")


def feed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the lines that would abort a load, with reasons. Publishes the full rows as ``quarantined_lines``."""
    lines = published(
        "quarantined_lines",
        get_quarantined_lines(read_table(spark, data_dir, "mention_feed")),
        out_dir,
    )
    return lines.select("file_name", "line_no", "reason", "bad_value")


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a load reads, skips, deduplicates, rejects and stages per file."""
    staged = stage_feed(spark, data_dir, properties=())
    return feed_quality.compute_file_load_stats(
        read_table(spark, data_dir, "mention_feed"), staged
    )


def compound_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the compound IDs whose stored structure depends on line and file order."""
    return feed_quality.find_conflicting_compounds(read_clean_lines(spark, data_dir))


def mention_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the frequencies overwritten by upserts, each with its effective file range. Publishes ``history``."""
    return published(
        "history",
        feed_quality.build_frequency_history(read_ordered_lines(spark, data_dir)),
        out_dir,
    )


def office_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the data excluded by loading only US patents, by patent office and year."""
    return feed_quality.coverage_by_office(
        clean_lines(read_table(spark, data_dir, "mention_feed"), office="")
    )


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct compounds and patents per year and section from sketches. Publishes ``file_sketches``."""
    file_sketches = published(
        "file_sketches",
        sketches.build_file_sketches(read_clean_lines(spark, data_dir)),
        out_dir,
    )
    return sketches.estimate_distinct_counts(file_sketches)


def approx_frequent_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the compounds, typically solvents and reagents, that appear in at least 0.5% of the clean lines."""
    return sketches.find_frequent_compounds(read_clean_lines(spark, data_dir))

"""Input and output helpers shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from molclaim.model import Warehouse
from molclaim.operators.feed import clean_lines
from molclaim.operators.pages import with_patent_status
from molclaim.operators.skew import join_many_to_one
from molclaim.operators.staging import MENTION_KEY, STORED_PROPERTIES, StagedFeed
from molclaim.runtime.scratch import materialize, new_scratch_path
from molclaim.runtime.sized import SizedTable
from molclaim.sources.feed_files import (
    unsplit_file_name,
    with_file_seq,
    with_part_names,
    write_feed_files,
)
from molclaim.sources.snapshots import publish_tables
from molclaim.sources.tables import read_table

LOADED_COLUMNS = (*MENTION_KEY, "freq", "pub_date", "bit_count")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a scratch directory that exists until the application ends."""
    return out_dir or new_scratch_path(spark, "output")


def published(table_name: str, df: DataFrame, out_dir: str | None) -> DataFrame:
    """Publish ``df`` as the named table in the output directory and read it back."""
    spark = df.sparkSession
    return publish_tables(
        spark, resolve_output_folder(spark, out_dir), **{table_name: df}
    ).table(table_name)


def read_salts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the salt fragments that are stripped during a load."""
    return read_table(spark, data_dir, "salt_list")


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's well-formed US patent lines into typed columns."""
    return clean_lines(read_table(spark, data_dir, "mention_feed"))


def read_ordered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean feed lines with a ``file_seq`` column."""
    return clean_lines(with_file_seq(read_table(spark, data_dir, "mention_feed")))


def stage_feed(
    spark: SparkSession, data_dir: str, properties: Sequence[str] = STORED_PROPERTIES
) -> StagedFeed:
    """Stage the entire feed as a single batch with the given molecular properties."""
    return StagedFeed(
        read_ordered_lines(spark, data_dir), read_salts(spark, data_dir), properties
    )


def read_patents_with_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored patents with the status parsed from their pages and materialize the result."""
    patents, fetches = (
        read_table(spark, data_dir, name) for name in ("stored_patents", "page_fetches")
    )
    return materialize(with_patent_status(patents, fetches))


def restore_feed_files(spark: SparkSession, data_dir: str, *, in_parts: bool) -> str:
    """Restore the archived feed table to gzip files and return their directory.

    If ``in_parts`` is true, large files are split into parts.
    """
    lines = read_table(spark, data_dir, "mention_feed")
    feed_dir = new_scratch_path(spark, "feed")
    if in_parts:
        write_feed_files(with_part_names(lines), feed_dir, col("part_name"))
    else:
        write_feed_files(lines, feed_dir, unsplit_file_name("file_name"))
    return feed_dir


def get_loaded_mentions(warehouse: Warehouse) -> DataFrame:
    """Return each mention with its patent number, publication date and compound's ``bit_count``."""
    bit_counts = SizedTable.measure(
        warehouse.compounds.select("compound_id", "bit_count")
    )
    return warehouse.with_tables(
        mentions=join_many_to_one(warehouse.mentions, bit_counts, "compound_id")
    ).dated_mentions

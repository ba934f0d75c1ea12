"""Queries that expose a load's intermediate results per file, for debugging the warehouse contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molclaim.operators.staging import MENTION_KEY, keep_first_per_file
from molclaim.plans.common import read_clean_lines, stage_feed


def dedupe_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate compounds within each file, keeping the SMILES of the first occurrence."""
    return keep_first_per_file(
        read_clean_lines(spark, data_dir), ["compound_id"], "smiles"
    )


def dedupe_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate patents within each file, keeping the publication date of the first occurrence."""
    return keep_first_per_file(
        read_clean_lines(spark, data_dir), ["patent_num"], "pub_date"
    )


def dedupe_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate mentions within each file, keeping the frequency of the first occurrence rather than summing."""
    return keep_first_per_file(read_clean_lines(spark, data_dir), MENTION_KEY, "freq")


def rejected_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's compounds that have an invalid or salt-only structure, with the rejection reason."""
    return stage_feed(spark, data_dir, properties=()).rejected.rows


def drop_invalid_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's mentions, excluding those of compounds rejected in that file."""
    mentions = stage_feed(spark, data_dir, properties=()).file_mentions
    return mentions.where("accepted").select("file_name", *MENTION_KEY, "freq")


def drop_orphan_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's patents, excluding those with no remaining mentions in that file."""
    patents = stage_feed(spark, data_dir, properties=()).file_patents
    return patents.where("accepted").select("file_name", "patent_num", "pub_date")

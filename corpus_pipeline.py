"""Corpus preprocessing pipeline: quality filtering, near-deduplication, benchmark decontamination and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory. The first three
only filter rows and leave all columns unchanged. Every stage treats null text as empty, never truncates text,
is unaffected by nulls in other columns, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molclaim.llm import bpe, quality
from molclaim.llm.decontamination import decontaminate
from molclaim.llm.near_duplicates import drop_near_duplicates
from molclaim.llm.tables import read_table
from molclaim.runtime.scratch import new_scratch_path, scratch_scope
from molclaim.runtime.session import repartition_if_small


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on ``labels`` rates as more likely clean than junk or toxic.

    If no document is labelled, all are kept.
    """
    ratings = quality.ratings_from_labels(read_table(spark, sf_dir, "labels"))
    return quality.select_by_grade(
        repartition_if_small(docs),
        quality.fit_quality_model(docs, ratings),
        quality.CLEAN,
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of repeated rows, exact duplicates and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or paraphrased."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode ``text``, replacing it with ``n_tokens``, ``token_ids`` and ``round_trips``.

    ``round_trips`` is true if the ids decode to the original text. Existing columns with these names are overwritten.
    """
    return bpe.encode(repartition_if_small(docs), bpe.Tokenizer.load(), verified=True)


STAGES = [
    ("quality_classifier", keep_clean),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to Parquet and then deleting its scratch data."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

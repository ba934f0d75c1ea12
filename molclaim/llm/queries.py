"""Predefined corpus queries. Each takes a Spark session and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from molclaim.llm import bpe, quality, sharding, url_filter
from molclaim.llm.decontamination import find_leaks
from molclaim.llm.language_model import fit_language_model, score_texts
from molclaim.llm.near_duplicates import duplicate_classes
from molclaim.llm.tables import read_table
from molclaim.runtime.session import repartition_if_small

SHARD_COUNT = 24

SITE_RULES = """
VALUES
    ('net', '/', 'block'),
    ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'),
    ('org', '/fr/', 'allow')
AS site_rules(host, path, verdict)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = bpe.Tokenizer.load()
    encoded = bpe.encode(
        repartition_if_small(_read_texts(spark, data_dir)), tokenizer, packed=True
    )
    return bpe.decode(encoded, tokenizer).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a verbatim or paraphrased benchmark item, with the item and the match evidence."""
    return find_leaks(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to rules mined from the labels.

    The number in a page's path is its document id. A URL is labelled bad if that document is junk or toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = regexp_extract(url_filter.url_path(col("url")), r"/([0-9]+)", 1).try_cast(
        "bigint"
    )
    labelled = pages.withColumn("doc_id", doc_id).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    token_rules = url_filter.mine_rules(
        labelled.selectExpr("url", "quality = 0 OR toxic = 1 AS is_bad")
    )
    return url_filter.classify_urls(pages, spark.sql(SITE_RULES), token_rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a corpus language model, holding out 10% of ids and all null ids."""
    docs = _read_texts(spark, data_dir).selectExpr(
        "*", "nvl(crc32(string(doc_id)) % 10, 0) = 0 AS held_out"
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return score_texts(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, identified by its lowest id, and the cluster size."""
    return duplicate_classes(_read_texts(spark, data_dir))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the quality filter."""
    docs = _read_texts(spark, data_dir)
    model = quality.fit_quality_model(
        docs, quality.ratings_from_labels(read_table(spark, data_dir, "labels"))
    )
    graded = quality.with_grades(
        repartition_if_small(docs), model, quality.CLEAN, keep_text=False
    )
    return graded.withColumn("keep", quality.is_selected())


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of each document's stored size, checksum, shard and slot, and its shard if one more is added."""
    records = _read_texts(spark, data_dir).selectExpr(
        "doc_id",
        "8L + nvl(octet_length(text), 0) AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'key' AS law",
    )
    scaled_out_shard = sharding.shard_for_key(
        col("doc_id"), sharding.uniform_shard_weights(SHARD_COUNT + 1)
    )
    return sharding.assign_shards(
        records, sharding.uniform_shard_weights(SHARD_COUNT)
    ).withColumn("grown_shard", scaled_out_shard)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")

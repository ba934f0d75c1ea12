"""Score a corpus with a log-bilinear language model trained on a full reference corpus or on a subset of itself.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-sequence (EOS) token. The
vocabulary is unbounded and stays in a DataFrame, so the model is class-based (Goodman 2001): the network predicts
one of a few hundred symbols, each either a frequent token or a class of other tokens with a common prefix. A symbol's
probability is split among its tokens by count, and every class reserves some mass for out-of-vocabulary (OOV) tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    xxhash64,
)

from molclaim.llm.batches import iter_chunks, sum_over_texts, with_computed_columns
from molclaim.llm.log_bilinear import Architecture, LogBilinear
from molclaim.runtime.scratch import materialize, materialize_with_metrics
from molclaim.runtime.session import repartition_if_small
from molclaim.runtime.shipping import ship_package

# Additive smoothing pseudocount, which is also the effective count of an OOV token.
SMOOTHING = 0.1

_PREFIX_LENGTH = 2
_MAX_RESIDENT_TOKEN_LENGTH = 40
_CHUNK_BYTES = 4 << 20
_COUNT_BATCH_CHUNKS = 8
# Warm up on 1/16 of the texts so that all tasks start training on the rest from the same usable model.
_PHASE_BOUNDS = (0, 1, 16)


@dataclass(frozen=True)
class Alphabet:
    """Maps tokens to symbol IDs: one per frequent token in ``tokens``, one per class in ``prefixes``, and a fallback."""

    tokens: pa.Array
    prefixes: pa.Array

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        prefix_ids = pc.index_in(
            pc.utf8_slice_codeunits(tokens, 0, _PREFIX_LENGTH), self.prefixes
        )
        token_ids = pc.index_in(tokens, self.tokens)
        return pc.coalesce(
            token_ids,
            pc.add(prefix_ids.fill_null(len(self.prefixes)), len(self.tokens)),
        ).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds the training ``count`` per ``token``, ``masses`` the smoothed count per symbol."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    masses: np.ndarray
    network: LogBilinear


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into tokens, appending the empty string as the EOS token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def fit_language_model(
    docs: DataFrame,
    architecture: Architecture = Architecture(),
    *,
    num_token_symbols: int = 192,
    num_prefix_symbols: int = 127,
    epochs: int = 1,
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train the network on them. Texts are not deduplicated.

    Each task trains a copy of the network on its partition and the parameters are averaged (McDonald, Hall and Mann
    2010), so scores vary slightly with the partitioning. If the input is empty, every token is OOV with probability 1.
    """
    ship_package(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token string, count bigint"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    counts, (total_tokens, vocab_size) = materialize_with_metrics(
        counts, "nvl(sum(count), 0)", "count(*)"
    )

    smoothed = counts.select("token", (col("count") + SMOOTHING).alias("mass"))
    top_tokens = (
        smoothed.orderBy(desc("mass"), "token").limit(num_token_symbols).toArrow()
    )
    remaining_counts = counts.where(~col("token").isin(top_tokens["token"].to_pylist()))
    by_prefix = remaining_counts.groupBy(
        substring("token", 1, _PREFIX_LENGTH).alias("token")
    )
    prefix_classes = by_prefix.agg(
        (F.sum("count") + SMOOTHING * count("*")).alias("mass")
    )
    prefix_classes = (
        prefix_classes.orderBy(desc("mass"), "token")
        .limit(num_prefix_symbols)
        .toArrow()
    )
    masses = np.append(top_tokens["mass"], prefix_classes["mass"])
    masses = np.append(
        masses, max(total_tokens + SMOOTHING * vocab_size - masses.sum(), 0)
    )
    masses[len(top_tokens) :] += SMOOTHING

    alphabet = Alphabet(
        *(
            table["token"].combine_chunks().cast(pa.string())
            for table in (top_tokens, prefix_classes)
        )
    )
    network = LogBilinear(masses / masses.sum(), architecture)
    hash_bucket = pmod(xxhash64("text"), _PHASE_BOUNDS[-1])
    for low, high in [*pairwise(_PHASE_BOUNDS)] * epochs:
        network = _train_network(
            network, alphabet, docs.where(hash_bucket.between(low, high - 1))
        )
    return LanguageModel(counts, total_tokens, vocab_size, alphabet, masses, network)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_broadcast_tokens: int = 1 << 18
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` and two log10 probabilities, ``base_score`` and ``score``.

    ``base_score`` is the smoothed unigram baseline and ``score`` comes from the full model. A null or empty text is
    scored as a single EOS token, and long texts are not truncated. Every row is scored regardless of its ID. Other
    columns pass through unless their names collide with an output column.

    Counts for up to ``max_broadcast_tokens`` of the most frequent tokens are broadcast. The rest are looked up with
    a join, which therefore has no hot keys. This limit does not affect the results.
    """
    short_token_counts = model.counts.where(
        length("token") <= _MAX_RESIDENT_TOKEN_LENGTH
    )
    top_counts = (
        _get_top_tokens(short_token_counts, max_broadcast_tokens)
        .toArrow()
        .combine_chunks()
    )
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (top_counts, model.alphabet, model.masses, model.network)
    )
    schema = "n_tokens bigint, n_known bigint, log_counts double, log_shares double, rare array<string>"
    packed_docs = repartition_if_small(
        docs.select(struct("*").withField("text", lit(0)).alias("others"), "text")
    )
    scored = with_computed_columns(
        packed_docs,
        "text",
        lambda texts: _score_chunk(texts, *model_broadcast.value),
        schema,
        chunk_size=_CHUNK_BYTES,
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    model_broadcast.unpersist()

    rare_token_stats = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_fetched"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("log_fetched"),
        )
    )
    log_counts = expr("log_counts + nvl(log_fetched, 0)")
    log_total = math.log10(model.train_tokens + SMOOTHING * (model.distinct_tokens + 1))
    result = (
        col("others")
        .withField("n_tokens", col("n_tokens"))
        .withField("n_known", expr("n_known + nvl(n_fetched, 0)"))
        .withField("base_score", log_counts - col("n_tokens") * log_total)
        .withField("score", log_counts + col("log_shares"))
    )
    return (
        scored.join(rare_token_stats, "row", "left")
        .select(result.alias("result"))
        .select("result.*")
        .drop("text")
    )


def _get_top_tokens(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` most frequent tokens, using a histogram cutoff to avoid sorting the vocabulary."""
    histogram = (
        counts.groupBy(expr("floor(4 * log2(count)) AS level"))
        .agg(F.max("count"), count("*"))
        .collect()
    )
    for _, max_count, bin_size in sorted(histogram, reverse=True):
        limit -= bin_size
        if limit < 0:
            return counts.where(col("count") > max_count)
    return counts


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_counts = (
        tokenize(chunk["text"]).values.value_counts()
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES)
    )
    for counts_batch in batched(chunk_counts, _COUNT_BATCH_CHUNKS):
        table = pa.Table.from_struct_array(pa.chunked_array(counts_batch))
        totals = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        yield from pa.table(
            {"token": totals["values"], "count": totals["counts_sum"]}
        ).to_batches()


def _train_network(
    network: LogBilinear, alphabet: Alphabet, docs: DataFrame
) -> LogBilinear:
    def train_partition(text_chunks: Iterator[pa.Array]) -> np.ndarray:
        local_network = LogBilinear(
            network.frequencies, network.architecture, network.state
        )
        num_tokens = 0
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for tokens in map(tokenize, text_chunks):
            encoded = tokens.values.dictionary_encode()
            symbols = alphabet.symbols(encoded.dictionary).take(encoded.indices)
            local_network.learn(
                local_network.contexts(symbols, tokens.offsets.to_numpy()), symbols, rng
            )
            num_tokens += len(symbols)
        return np.append(local_network.state * num_tokens, num_tokens)

    total = sum_over_texts(
        docs, train_partition, (network.state.size + 1,), _CHUNK_BYTES
    )
    if not total[-1]:
        return network
    return LogBilinear(
        network.frequencies, network.architecture, total[:-1].reshape(2, -1) / total[-1]
    )


def _score_chunk(
    texts: pa.Array,
    top_counts: pa.Table,
    alphabet: Alphabet,
    masses: np.ndarray,
    network: LogBilinear,
) -> list:
    """Return per-text partial sums, treating tokens missing from ``top_counts`` as OOV, and a list of those tokens."""
    tokens = tokenize(texts)
    encoded = tokens.values.dictionary_encode()
    offsets = tokens.offsets.to_numpy()
    counts = (
        top_counts["count"]
        .take(pc.index_in(encoded.dictionary, top_counts["token"]))
        .fill_null(0)
        .to_numpy()
    )
    symbols, is_known = (
        values.take(encoded.indices)
        for values in (alphabet.symbols(encoded.dictionary), counts > 0)
    )
    log_shares = network.log_probabilities(
        network.contexts(symbols, offsets), symbols
    ) - np.log(masses).take(symbols)
    token_stats = (
        is_known.astype(np.int64),
        np.log10(counts + SMOOTHING).take(encoded.indices),
        log_shares / np.log(10),
    )
    rare_indices = np.flatnonzero(~is_known)
    rare_by_text = pa.ListArray.from_arrays(
        rare_indices.searchsorted(offsets), tokens.values.take(rare_indices)
    )
    return [
        np.diff(offsets),
        *(np.add.reduceat(values, offsets[:-1]) for values in token_stats),
        rare_by_text,
    ]

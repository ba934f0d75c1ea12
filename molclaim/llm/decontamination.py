"""Detection of verbatim or reworded benchmark items: latent semantic retrieval, then alignment and answer checks.

Each document passage is projected into the latent space and compared with the benchmark passages within its own
partition, so no corpus text is shuffled. A large benchmark is processed in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    greatest,
    inline,
    length,
    lit,
    size,
)

from molclaim.llm.alignment import lcs_length
from molclaim.llm.batches import with_computed_columns
from molclaim.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    compute_idf,
)
from molclaim.llm.rows import row_key, anti_join_keys
from molclaim.llm.words import Words, letters_and_digits
from molclaim.operators.ordering import with_running_sums
from molclaim.runtime.scratch import materialize, materialize_with_metrics
from molclaim.runtime.session import repartition_if_small
from molclaim.runtime.sized import SizedTable

_LEAKS_SCHEMA = "leaks array<struct<item_id bigint, start_word int, overlap double, has_answer boolean, cosine double>>"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search settings for leak detection.

    A passage is a candidate if its cosine similarity to a benchmark passage, in a space of ``rank`` dimensions, is
    at least ``min_cosine`` times that of a verbatim copy. The surrounding text leaks the item if it contains, in
    order, a ``min_overlap`` fraction of the item's words, or a ``min_overlap_with_answer`` fraction and the full
    answer. An item with no answer is treated as a completion task whose answer is its last ``ending_words`` words.
    An overlap of fewer than ``min_words`` words may be coincidental, so it counts only as a contiguous match of the
    whole item. A long item is matched on the ``excerpt_words`` words around each candidate, so partial quotes count.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    ending_words: int = 4
    min_words: int = 8
    excerpt_words: int = 64
    block_characters: int = 200_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and leaked item, with ``doc_id``, ``item_id`` and details of the best match.

    The details are the passage's ``start_word``, ``overlap``, ``has_answer`` and ``cosine``. The benchmark has
    ``item_id``, ``text`` and optionally ``answer``. Case and punctuation are ignored. Null, empty and wordless texts
    on either side match nothing, and long texts are searched in full. Duplicate documents are each reported, while
    items are deduplicated. Ties resolve to the first match. Null ids are reported as null; other columns are ignored.
    """
    return _match_benchmark(docs, benchmark, rules).select(
        "key.doc_id", inline("leaks")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns. Each row is evaluated on its own text."""
    return anti_join_keys(
        docs,
        row_key(docs),
        SizedTable.write(
            _match_benchmark(docs, benchmark, rules).select("key").distinct()
        ),
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    texts_df = repartition_if_small(docs.select(row_key(docs).alias("key"), "text"))
    idf = compute_idf(texts_df)
    matches_df = texts_df.selectExpr(
        "key", f"CAST(NULL AS struct<{_LEAKS_SCHEMA}>).leaks AS leaks"
    ).limit(0)
    for items in _iter_benchmark_blocks(benchmark, rules.block_characters):
        passages = Passages(items["text"])
        if len(passages.word_hashes):
            index = BenchmarkIndex(
                items,
                passages,
                fit_latent_space(texts_df, passages, idf, rules.rank),
                rules,
            )
            matches_df = matches_df.union(_search_index(texts_df, index))
    return matches_df


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[pa.Table]:
    """Yield the distinct items in blocks. A block exceeds ``block_characters`` by at most one item."""
    answer_expr = "string(answer)" if "answer" in benchmark.columns else "string(NULL)"
    items_df = (
        benchmark.selectExpr("item_id", "text", f"{answer_expr} AS answer")
        .where("text != ''")
        .distinct()
    )
    # Apply a minimum size because even the shortest item occupies a full passage.
    item_size = greatest(
        length(concat_ws("", "text", "answer")), lit(4 * PASSAGE_WORDS)
    )
    offsets_df = with_running_sums(
        items_df, {"end": item_size}, [], ["item_id", "text", "answer"]
    )
    blocks_df = offsets_df.withColumn(
        "block", floor((col("end") - item_size) / block_characters)
    )
    blocks_df, (block_count,) = materialize_with_metrics(
        blocks_df, "nvl(max(block) + 1, 0)"
    )
    for block in range(block_count):
        yield blocks_df.where(col("block") == block).toArrow().sort_by("end")


def _search_index(texts_df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    broadcast_index = texts_df.sparkSession.sparkContext.broadcast(index)
    results_df = with_computed_columns(
        texts_df,
        "text",
        lambda chunk: [broadcast_index.value.leaks(chunk)],
        _LEAKS_SCHEMA,
    )
    matches_df = materialize(results_df.where(size("leaks") > 0))
    broadcast_index.unpersist()
    return matches_df


class BenchmarkIndex:
    """Search index over a block of benchmark items, with their passages projected into a latent space."""

    def __init__(
        self, items: pa.Table, passages: Passages, space: LatentSpace, rules: LeakRules
    ):
        self._item_ids = items["item_id"].to_pylist()
        self._passages = passages
        self._space = space
        self._rules = rules
        self._answers = [
            (
                answer
                if len(answer)
                else passages.words_of(item_idx)[-rules.ending_words :]
            ).tobytes()
            for item_idx, answer in enumerate(
                Words(items["answer"], letters_and_digits).by_text()
            )
        ]
        vectors = space.project(passages)
        # A copy of a short item shares its passage with other words, which lowers its maximum cosine similarity.
        fill_ratio = np.minimum(
            np.diff(passages.word_bounds)[passages.text_no] / PASSAGE_WORDS, 1
        )
        verbatim_cosine = np.maximum(
            (vectors**2).sum(axis=1) * np.sqrt(fill_ratio), 1e-9
        )
        self._probes = np.ascontiguousarray(vectors.T / verbatim_cosine, np.float32)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best match for every leaked item in each text."""
        passages = Passages(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for doc_passage, item_passage, cosine in self._candidates(passages):
            text_idx = passages.text_no[doc_passage]
            start = passages.start.item(doc_passage)
            item_idx = self._passages.text_no[item_passage]
            evidence = self._check(
                passages.words_of(text_idx),
                start,
                item_idx,
                self._passages.start.item(item_passage),
            )
            if (
                evidence
                and (*evidence, cosine) > best_matches[text_idx].get(item_idx, ())[2:]
            ):
                best_matches[text_idx][item_idx] = (
                    self._item_ids[item_idx],
                    start,
                    *evidence,
                    cosine,
                )
        return [list(matches.values()) for matches in best_matches]

    def _candidates(
        self, passages: Passages, batch_size: int = 512
    ) -> Iterator[tuple[int, int, float]]:
        vectors = self._space.project(passages)
        for batch_start in range(0, len(vectors), batch_size):
            cosines = (
                vectors[batch_start : batch_start + batch_size] @ self._probes
            ).ravel()
            for flat_idx in np.flatnonzero(cosines >= self._rules.min_cosine).tolist():
                doc_passage, item_passage = divmod(flat_idx, len(self._passages))
                yield batch_start + doc_passage, item_passage, cosines.item(flat_idx)

    def _check(
        self, words: np.ndarray, start: int, item_idx: int, item_start: int
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the words around ``start`` leak the item's excerpt, otherwise None."""
        rules = self._rules
        item_words = self._passages.words_of(item_idx)
        centered_start = item_start + STRIDE_WORDS - rules.excerpt_words // 2
        excerpt_start = max(
            min(centered_start, len(item_words) - rules.excerpt_words), 0
        )
        excerpt = item_words[excerpt_start : excerpt_start + rules.excerpt_words]
        # The margin allows for misaligned passages and inserted words.
        expected_start = start + excerpt_start - item_start
        margin = PASSAGE_WORDS + len(excerpt) // 4
        window = words[
            max(expected_start - margin, 0) : expected_start + len(excerpt) + margin
        ]
        has_answer = self._answers[item_idx] in window.tobytes()
        if len(excerpt) < rules.min_words:
            return (1.0, has_answer) if excerpt.tobytes() in window.tobytes() else None
        min_overlap = rules.min_overlap_with_answer if has_answer else rules.min_overlap
        min_length = max(math.ceil(min_overlap * len(excerpt) - 1e-9), rules.min_words)
        match_length = lcs_length(window, excerpt, min_length)
        return (
            (match_length / len(excerpt), has_answer)
            if match_length >= min_length
            else None
        )

"""Corpus quality scoring with an ordinal regression model trained on a bounded sample of rated documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nvl, when, xxhash64

from molclaim.llm.batches import iter_chunks, with_computed_columns
from molclaim.llm.ordinal import (
    SparseFeatures,
    OrdinalModel,
    fit_ordinal,
    extract_hashed_features,
)
from molclaim.runtime.scratch import materialize_with_metrics

JUNK, TOXIC, CLEAN = range(3)

_FEATURES_PER_PART = 1 << 19
_SCORES_SCHEMA = "quality_score double, expected_grade double, tail_probability double"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Fitting runs in a single process, so the sample is capped at ``max_examples`` rated ids,
    selected by hash, and downsampled further if their texts exceed roughly ``max_features`` features in total.
    """

    max_examples: int = 10_000
    max_features: int = 8_000_000
    penalty: float = 0.001
    iterations: int = 60


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to (``doc_id``, ``grade``); the grade is null if a needed flag is null."""
    toxicity_grade = when(col("toxic") == 0, CLEAN).when(col("toxic") != 0, TOXIC)
    grade = when(col("quality") == 0, JUNK).when(col("quality") != 0, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame, ratings: DataFrame, config: TrainingConfig = TrainingConfig()
) -> OrdinalModel | None:
    """Fit a model to the numeric ``grade`` per ``doc_id`` in ``ratings``. Return None if no document is rated.

    Ratings containing nulls are ignored, a document with multiple ratings gets its lowest grade, and duplicate
    rows count as one example. Other columns are ignored.
    """
    min_grades = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sampled_ratings = min_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_ratings), "doc_id")
    examples = examples.selectExpr(
        "shiftrightunsigned(xxhash64(doc_id, text), 1) AS lot", "grade", "text"
    )

    def featurize(texts: pa.Array) -> list[pa.Array]:
        features = extract_hashed_features(texts)
        return [
            pa.ListArray.from_arrays(features.bounds, array)
            for array in (features.columns, features.values)
        ]

    examples = with_computed_columns(
        examples, "text", featurize, "columns array<int>, values array<float>"
    )
    examples, (feature_count,) = materialize_with_metrics(
        examples.dropDuplicates(["lot"]), "nvl(sum(size(columns)), 1)"
    )
    sample = (
        examples.where(col("lot") / 2.0**63 <= config.max_features / feature_count)
        .toArrow()
        .sort_by("lot")
    )
    if not len(sample):
        return None
    feature_chunks = [
        _to_sparse_features(chunk)
        for chunk in iter_chunks(sample.to_batches(), "columns", _FEATURES_PER_PART)
    ]
    return fit_ordinal(
        feature_chunks, sample["grade"].to_numpy(), config.penalty, config.iterations
    )


def with_grades(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    *,
    keep_text: bool = True,
) -> DataFrame:
    """Add ``quality_score``, ``expected_grade`` and ``tail_probability``, which is P(grade >= ``min_grade``).

    Scores depend only on a row's full text, so identical texts score the same. Null text is treated as empty.
    Without a model, all three columns are null. Existing columns with these names are replaced; others are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        fitted_model = broadcast_model.value
        if fitted_model is None:
            return [[None] * len(texts)] * 3
        scores = extract_hashed_features(texts).times(fitted_model.weights)
        probabilities = -np.diff(fitted_model.tails(scores), append=0)
        return [
            scores,
            probabilities @ fitted_model.grades,
            probabilities @ (fitted_model.grades >= min_grade),
        ]

    return with_computed_columns(
        docs, "text", score_batch, _SCORES_SCHEMA, keep_source=keep_text
    )


def is_selected(confidence: float = 0.5) -> Column:
    """Return the predicate ``tail_probability >= confidence`` for ``with_grades`` rows; true if there was no model."""
    return nvl(col("tail_probability") >= confidence, lit(True))


def select_by_grade(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float,
    confidence: float = 0.5,
) -> DataFrame:
    """Filter to the rows that satisfy ``is_selected``, leaving their columns unchanged."""
    # Use temporary aliases so that the score columns do not overwrite input columns with the same names.
    aliases = [
        "text" if name.lower() == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    graded = with_grades(docs.toDF(*aliases), model, min_grade)
    return graded.where(is_selected(confidence)).select(*aliases).toDF(*docs.columns)


def _to_sparse_features(examples: pa.RecordBatch) -> SparseFeatures:
    offsets = np.append(0, np.cumsum(examples["columns"].value_lengths()))
    return SparseFeatures(
        offsets,
        examples["columns"].flatten().to_numpy(),
        examples["values"].flatten().to_numpy(),
    )

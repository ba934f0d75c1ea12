from collections import Counter

import numpy as np
import pytest

from molclaim.llm import quality, queries
from molclaim.llm.ordinal import SparseFeatures, fit_ordinal
from molclaim.llm.quality import (
    CLEAN,
    JUNK,
    TOXIC,
    TrainingConfig,
    fit_quality_model,
    select_by_grade,
    with_grades,
)
from molclaim.llm.tables import read_table
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import assert_same_rows, create_dataframe, table_to_rows

RATINGS_SCHEMA = "doc_id bigint, grade int"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a quality model on five synthetic grades that decrease as the count of "blah" increases."""
    docs = make_corpus(
        spark,
        [
            generate_text(60, seed) + " blah" * (4 - seed % 5) ** 2
            for seed in range(400)
        ],
    )
    return fit_quality_model(
        docs,
        create_dataframe(
            spark, [(seed, 10 * (seed % 5)) for seed in range(400)], RATINGS_SCHEMA
        ),
    )


def test_fit_ordinal_recovers_true_parameters():
    rng = np.random.default_rng(0)
    thresholds = np.array([-1.0, 0.5, 2.5])
    values = rng.random((30_000, 2), np.float32)
    scores = values @ [5.0, -3.0]
    ratings = np.searchsorted(thresholds, scores + rng.logistic(size=len(scores)))
    features = SparseFeatures(
        np.arange(0, values.size + 1, 2), np.tile([7, 9], len(values)), values.ravel()
    )
    fitted_model = fit_ordinal([features], ratings, penalty=1e-4, iterations=200)
    assert fitted_model.thresholds == pytest.approx(thresholds, abs=0.15)
    assert fitted_model.weights[[7, 9]] == pytest.approx([5, -3], abs=0.2)


def test_predicts_grades_and_tail_probabilities_for_unseen_texts(spark, model):
    docs = make_corpus(
        spark,
        [
            generate_text(60, 1000 + seed) + " blah" * (4 - seed % 5) ** 2
            for seed in range(100)
        ],
    )
    assert (np.diff(model.thresholds) > 0).all()
    predictions = table_to_rows(
        with_grades(docs, model, 25), "doc_id", "expected_grade", "tail_probability"
    )
    assert (
        np.mean([abs(grade - 10 * (doc_id % 5)) for doc_id, grade, _ in predictions])
        < 3
    )
    assert (
        np.mean(
            [
                (tail_prob > 0.5) == (doc_id % 5 > 2)
                for doc_id, _, tail_prob in predictions
            ]
        )
        > 0.9
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    docs, labels = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    ratings = quality.ratings_from_labels(labels)
    fitted_model = fit_quality_model(docs, ratings.where("doc_id % 3 != 0"))
    held_out_docs = docs.join(ratings.where("doc_id % 3 = 0"), "doc_id")
    selected_docs = select_by_grade(held_out_docs, fitted_model, CLEAN)
    selected_counts, total_counts = (
        Counter(table_to_rows(df.select("grade")))
        for df in (selected_docs, held_out_docs)
    )
    junk_pass_rate, toxic_pass_rate, clean_pass_rate = (
        selected_counts[grade,] / total_counts[grade,] for grade in (JUNK, TOXIC, CLEAN)
    )
    assert junk_pass_rate < 0.03 and toxic_pass_rate < 0.15 and clean_pass_rate > 0.99


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    docs = create_dataframe(spark, [*EDGE_CASE_ROWS, (9, "blah " * 50)], DOCS_SCHEMA)
    docs = docs.selectExpr("*", "'x' AS tail_probability", "1 AS column_0")
    predictions = table_to_rows(
        with_grades(docs, model, 10), "doc_id", "text", "tail_probability"
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1
    assert all(0 <= tail_prob <= 1 for *_, tail_prob in predictions)
    assert len({tail_prob for _, text, tail_prob in predictions if not text}) == 1
    expected = [
        (doc_id, text, "x", 1)
        for doc_id, text, tail_prob in predictions
        if tail_prob >= 0.5
    ]
    assert {doc_id for doc_id, *_ in expected} & {4, 9} == {4}
    assert_same_rows(table_to_rows(select_by_grade(docs, model, 10)), expected)
    assert select_by_grade(
        create_dataframe(spark, [], DOCS_SCHEMA), model, 10
    ).isEmpty()


def test_handles_edge_case_ratings(spark):
    docs = create_dataframe(spark, EDGE_CASE_ROWS, DOCS_SCHEMA).selectExpr(
        "*", "7 AS grade"
    )
    ratings = create_dataframe(
        spark,
        [(1, 0), (4, 2), (5, 9), (5, 1), (6, None), (None, 5), (77, 3)],
        RATINGS_SCHEMA,
    )
    assert fit_quality_model(docs, ratings).grades.tolist() == [0, 1, 2]
    single_grade_model = fit_quality_model(docs, ratings.where("doc_id = 4"))
    assert set(
        table_to_rows(
            with_grades(docs, single_grade_model, 2),
            "expected_grade",
            "tail_probability",
        )
    ) == {(2, 1)}
    assert fit_quality_model(docs, ratings.limit(0)) is None
    assert select_by_grade(docs, None, 2).count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "training", [TrainingConfig(max_examples=20), TrainingConfig(max_features=2000)]
)
def test_training_sample_size_is_bounded(spark, training):
    docs = make_corpus(spark, [generate_text(60, seed) for seed in range(200)])
    assert (
        10
        <= len(
            fit_quality_model(
                docs, docs.selectExpr("doc_id", "doc_id AS grade"), training
            ).grades
        )
        <= 35
    )


def test_maps_labels_to_grades(spark):
    cases = [
        (0, 0, JUNK),
        (0, None, JUNK),
        (1, 1, TOXIC),
        (1, 0, CLEAN),
        (1, None, None),
        (None, 1, None),
    ]
    labels = create_dataframe(spark, cases, "quality int, toxic int, doc_id bigint")
    assert all(
        expected == grade
        for expected, grade in table_to_rows(quality.ratings_from_labels(labels))
    )


def test_grade_query_grades_every_document(spark, data_root):
    predictions = table_to_rows(
        queries.quality_grades(spark, f"{data_root}/sf0.01"), "doc_id", "keep"
    )
    assert sorted(doc_id for doc_id, _ in predictions) == list(range(1000))
    assert 0.7 < np.mean([keep for _, keep in predictions]) < 0.85

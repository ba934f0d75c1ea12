import re

import numpy as np
import pyarrow as pa
import pytest

from molclaim.llm import queries
from molclaim.llm.decontamination import LeakRules, decontaminate, find_leaks
from molclaim.llm.latent_space import Passages, fit_latent_space, compute_idf
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, create_dataframe, table_to_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def pad_with_random_text(passage, seed):
    return f"{generate_text(seed % 97, 5000 + seed)} {passage} {generate_text(seed % 31, 9000 + seed)}"


def dense_tf_idf(passages, idf, terms):
    matrix = np.zeros((len(passages), len(terms)))
    for row, start in zip(matrix, passages.first):
        passage_terms = np.concatenate(
            [np.unique(half) for half in passages.terms[start : start + 2]]
        )
        unique_terms, counts = np.unique(passage_terms, return_counts=True)
        weights = dict(
            zip(
                unique_terms.tolist(),
                counts * idf[unique_terms] / np.linalg.norm(counts * idf[unique_terms]),
            )
        )
        row[:] = [weights.get(term, 0) for term in terms]
    return matrix


def test_distributed_svd_matches_dense_svd(spark):
    items = [generate_text(30, seed) for seed in range(40)]
    texts = [
        pad_with_random_text(items[int(seed**0.5) % 6], seed) for seed in range(120)
    ]
    docs = make_corpus(spark, texts).repartition(4)
    passages = Passages(pa.array(items))
    idf = compute_idf(docs)
    space = fit_latent_space(docs, passages, idf, rank=6, passes=5)

    terms = np.flatnonzero(space.vocabulary.column_of).tolist()
    item_matrix, corpus_matrix = (
        dense_tf_idf(Passages(pa.array(source_texts)), idf, terms)
        for source_texts in (items, texts)
    )
    stacked = np.vstack(
        [item_matrix, corpus_matrix * np.sqrt(len(item_matrix) / len(corpus_matrix))]
    )
    _, singular_values, right_vectors = np.linalg.svd(stacked, full_matrices=False)
    assert space.singular_values == pytest.approx(singular_values[:6], rel=0.02)
    assert abs(space.project(passages)[:, 0]) == pytest.approx(
        abs(item_matrix @ right_vectors[0]), abs=0.02
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(block_characters=40_000)])
def test_detects_copies_and_paraphrases_without_false_positives(spark, rules):
    items = [generate_text(12 + seed % 60, seed) for seed in range(300)]
    copies = [
        pad_with_random_text(item.replace(" ", ", ").replace("a", "A"), seed)
        for seed, item in enumerate(items)
    ]
    paraphrases = [
        pad_with_random_text(
            apply_random_edits(item, len(item.split()) // 4, seed), seed
        )
        for seed, item in enumerate(items)
    ]
    reversed_texts = [
        pad_with_random_text(" ".join(item.split()[::-1]), seed)
        for seed, item in enumerate(items)
        if len(item) > 150
    ]
    clean_texts = [generate_text(300, 1000 + seed) for seed in range(600)]
    docs = make_corpus(spark, copies + paraphrases + reversed_texts + clean_texts)
    leaks = set(
        table_to_rows(
            find_leaks(
                docs,
                create_dataframe(spark, list(enumerate(items)), ITEMS_SCHEMA),
                rules,
            ),
            "doc_id",
            "item_id",
        )
    )
    assert (
        {(seed, seed) for seed in range(300)}
        <= leaks
        <= {(seed, seed % 300) for seed in range(600)}
    )
    assert len(leaks) - 300 >= 0.95 * 300


def test_low_overlap_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = generate_text(40, 1)
    paraphrase = " ".join(
        f"other{i}" if i % 5 < 2 else word for i, word in enumerate(question.split())
    )
    texts = [
        f"{paraphrase} It is Mount Orrin.",
        f"{paraphrase} Nobody knows.",
        f"{generate_text(40, 2)} Mount Orrin",
    ]
    docs = make_corpus(
        spark, [*texts, *(generate_text(200, seed) for seed in range(10, 60))]
    )
    benchmark = create_dataframe(
        spark, [(7, question, "mount orrin")], f"{ITEMS_SCHEMA}, answer string"
    )
    assert table_to_rows(
        find_leaks(docs, benchmark), "doc_id", "overlap", "has_answer"
    ) == [(0, 0.6, True)]


def test_handles_edge_case_rows_in_corpus_and_benchmark(session):
    long_text = EDGE_CASE_ROWS[3][1]
    long_item = generate_text(3000, 11)
    suffix = " ".join(long_text.split()[-25:])
    excerpt = " ".join(long_item.split()[1500:1600])
    items = [
        (1, suffix),
        (1, suffix),
        (2, None),
        (3, ""),
        (4, "?!"),
        (None, "twice to the letter"),
        (5, long_item),
    ]
    benchmark = create_dataframe(session, items, ITEMS_SCHEMA).selectExpr(
        "*", "1 AS block"
    )
    rows = [*EDGE_CASE_ROWS, (6, pad_with_random_text(excerpt, 50))]
    docs = create_dataframe(session, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS leaks", "3 AS item_id"
    )
    assert_same_rows(
        table_to_rows(find_leaks(docs, benchmark), "doc_id", "item_id"),
        [(4, 1), (5, None), (5, None), (6, 5)],
    )
    expected = [(*row, 1, 2, 3) for row in EDGE_CASE_ROWS if row[0] not in (4, 5)]
    assert_same_rows(table_to_rows(decontaminate(docs, benchmark)), expected)


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_corpus(spark, ["a b c"]), create_dataframe(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert find_leaks(
        create_dataframe(spark, [], DOCS_SCHEMA),
        create_dataframe(spark, [(1, generate_text(20, 1))], ITEMS_SCHEMA),
    ).isEmpty()


def test_leak_query_matches_substring_search(spark, data_root):
    docs, items = (
        [
            (row_id, " ".join(re.findall(r"[^\W_]+", text.lower())))
            for row_id, text in read_sample_rows(data_root, *source, "text")
        ]
        for source in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert expected
    assert_same_rows(
        table_to_rows(
            queries.benchmark_leaks(spark, f"{data_root}/sf0.01"), "doc_id", "item_id"
        ),
        expected,
    )

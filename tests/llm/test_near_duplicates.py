from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from molclaim.llm import near_duplicates, queries
from molclaim.llm.near_duplicates import drop_near_duplicates, duplicate_classes
from molclaim.llm.order_minhash import OrderMinHash, label_occurrences
from molclaim.llm.words import splitmix64_finalize
from tests.llm.corpora import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_corpus,
    apply_random_edits,
    generate_text,
    read_sample_rows,
)
from tests.llm.test_words import reference_lcs_length
from tests.support import assert_same_rows, create_dataframe, table_to_rows


def reference_duplicate_classes(texts):
    """Compute duplicate classes by running a full LCS alignment on every pair that shares enough shingles."""
    tokens = [text.lower().split() for text in texts]
    shingles = [
        np.array(
            [
                hash(tuple(doc_tokens[i : i + 5]))
                for i in range(max(len(doc_tokens) - 4, 1))
            ]
        )
        for doc_tokens in tokens
    ]
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in enumerate(shingles):
        for shingle, count in Counter(doc_shingles.tolist()).items():
            for occurrence in range(count):
                inverted_index[shingle, occurrence].append(doc_id)
    pair_overlaps = Counter()
    classes = np.arange(len(texts))
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        pair_overlaps.update(dict.fromkeys(combinations(doc_ids, 2), count))
    for (a, b), overlap in pair_overlaps.items():
        total = len(shingles[a]) + len(shingles[b])
        if 9 * overlap >= 4 * total and classes[a] != classes[b]:
            if 9 * reference_lcs_length(shingles[a], shingles[b]) >= 4 * total:
                classes[classes == max(classes[a], classes[b])] = min(
                    classes[a], classes[b]
                )
    return [
        (doc_id, int(class_id), int((classes == class_id).sum()))
        for doc_id, class_id in enumerate(classes)
    ]


def test_key_collision_rate_reflects_similarity_and_order():
    minhash = OrderMinHash(shingle_words=1, key_count=1000)
    word_hashes = splitmix64_finalize(np.arange(1, 901, dtype=np.uint64))

    def compute_collision_rate(other_hashes):
        return (
            minhash.sketch(word_hashes)[1] == minhash.sketch(other_hashes)[1]
        ).mean()

    assert compute_collision_rate(word_hashes) == 1
    assert compute_collision_rate(
        np.append(word_hashes[:800], ~word_hashes[800:])
    ) == pytest.approx(0.8**3, abs=0.06)
    assert compute_collision_rate(
        np.random.default_rng(0).permutation(word_hashes)
    ) == pytest.approx(1 / 6, abs=0.05)
    assert compute_collision_rate(word_hashes[::-1]) == 0


def test_repeated_shingles_get_distinct_occurrence_labels():
    first_labels, second_labels = (
        label_occurrences(np.array(shingles, np.uint64) << 40)
        for shingles in ([7, 7, 3, 7], [3, 7, 7])
    )
    assert len(set(first_labels)) == 4
    assert second_labels.tolist() == first_labels[[2, 0, 1]].tolist()


def test_duplicate_classes_match_all_pairs_alignment(session):
    base_text = generate_text(150, 1)
    boilerplate = generate_text(70, 2)
    edit_chain = [generate_text(200, 3)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, 900 + step))
    halves = generate_text(80, 4), generate_text(80, 5)
    texts = [
        *(apply_random_edits(base_text, seed % 9, seed) for seed in range(70)),
        *(f"{boilerplate} {generate_text(3 + seed, 100 + seed)}" for seed in range(40)),
        *edit_chain[::-1],
        *(
            " ".join(halves),
            " ".join(halves[::-1]),
            "\n".join(halves).replace("a", "A"),
        ),
        *("spam " * count for count in (30, 100, 110)),
    ]
    expected = reference_duplicate_classes(texts)
    assert {size for _, _, size in expected} >= {1, 2, 9}
    assert_same_rows(
        table_to_rows(duplicate_classes(make_corpus(session, texts))), expected
    )


def test_alignment_count_is_bounded_for_large_class_and_shared_boilerplate(
    spark, monkeypatch
):
    alignment_counts = []
    original_verified = near_duplicates._verified

    def spy_verified(pairs, *args):
        alignment_counts.append(pairs.distinct().count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", spy_verified)
    originals = generate_text(200, 1), f"{generate_text(25, 2)} {generate_text(200, 1)}"
    copies = [
        apply_random_edits(originals[seed % 3 > 0], 1 + seed % 4, seed)
        for seed in range(1000)
    ]
    boilerplate_texts = [
        f"{generate_text(60, 2)} {generate_text(120, 10 + seed)}"
        for seed in range(1000)
    ]
    sizes = Counter(
        table_to_rows(
            duplicate_classes(make_corpus(spark, copies + boilerplate_texts)),
            "class_size",
        )
    )
    assert sizes == {(1000,): 1000, (1,): 1000}
    assert sum(alignment_counts) < 4000


def test_handles_edge_case_rows(spark):
    long_copy = (8, apply_random_edits(EDGE_CASE_ROWS[3][1], 200, 1))
    blank_rows = [(doc_id, 1, 4) for doc_id in (1, 2, 3, None)]
    singleton_rows = [
        (6, 6, 1),
        (6, 6, 1),
        (None, None, 1),
        (-(1 << 63), -(1 << 63), 1),
    ]
    expected = [
        *blank_rows,
        *singleton_rows,
        (4, 4, 2),
        (8, 4, 2),
        (5, 5, 2),
        (5, 5, 2),
    ]
    assert_same_rows(
        table_to_rows(
            duplicate_classes(
                create_dataframe(spark, [*EDGE_CASE_ROWS, long_copy], DOCS_SCHEMA)
            )
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(session):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 4]
    docs = create_dataframe(session, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS key", "2 AS digest", "3 AS node"
    )
    expected = [
        (*row, 1, 2, 3) for row in set(rows) - {(2, ""), (3, " \n\t "), (None, None)}
    ]
    assert_same_rows(table_to_rows(drop_near_duplicates(docs)), expected)


def test_handles_empty_input(spark):
    assert duplicate_classes(create_dataframe(spark, [], DOCS_SCHEMA)).isEmpty()
    assert drop_near_duplicates(create_dataframe(spark, [], DOCS_SCHEMA)).isEmpty()


def test_duplicate_classes_query_matches_reference(spark, data_root):
    texts = [
        text
        for _, text in sorted(
            read_sample_rows(data_root, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(
        table_to_rows(queries.near_duplicate_classes(spark, f"{data_root}/sf0.01")),
        reference_duplicate_classes(texts),
    )

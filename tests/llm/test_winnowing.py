import random

import pytest
import regex
import xxhash
from pyspark.sql.functions import col, lit

from molclaim.llm.winnowing import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    Winnowing,
    jaccard_similarity,
    shared_kgrams,
    with_fingerprints,
)
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text, words
from tests.support import create_dataframe, table_to_rows

REFERENCE_UNIT_PATTERNS = {
    WORD_PATTERN: r"\p{Han}|[\p{L}\p{M}\p{N}]+",
    CHARACTER_PATTERN: CHARACTER_PATTERN,
}


def rotate_left(value, bits):
    return (value << bits % 64 | value >> -bits % 64) % 2**64


def reference_fingerprint(text, winnowing):
    """Compute k-gram hashes with a rolling hash and select the rightmost minimum in each window."""
    units = regex.findall(REFERENCE_UNIT_PATTERNS[winnowing.unit], (text or "").lower())
    units = [xxhash.xxh64_intdigest(unit.encode(), 42) for unit in units]
    units += [0] * (winnowing.k - len(units)) * bool(units)
    kgram_hashes, rolling_hash = [], 0
    for position, unit_hash in enumerate(units):
        outgoing_hash = (
            rotate_left(units[position - winnowing.k], winnowing.k)
            if position >= winnowing.k
            else 0
        )
        rolling_hash = rotate_left(rolling_hash, 1) ^ outgoing_hash ^ unit_hash
        kgram_hashes += [rolling_hash - (rolling_hash >> 63 << 64)] * (
            position >= winnowing.k - 1
        )
    starts = range(max(len(kgram_hashes) - winnowing.window + 1, bool(kgram_hashes)))
    windows = (
        range(start, min(start + winnowing.window, len(kgram_hashes)))
        for start in starts
    )
    selected_positions = {
        min(reversed(window), key=kgram_hashes.__getitem__) for window in windows
    }
    return [
        {"position": position, "hash": kgram_hashes[position]}
        for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(
    "winnowing",
    [
        Winnowing(),
        Winnowing(1, 1),
        Winnowing(2, 7),
        Winnowing(12, 5, CHARACTER_PATTERN),
    ],
)
def test_fingerprints_match_rolling_hash_reference(spark, winnowing):
    texts_with_ties = [
        " ".join(random.Random(size).choices("ab", k=size)) for size in range(40)
    ]
    edge_cases = [
        row
        for row in EDGE_CASE_ROWS
        if winnowing == Winnowing() or len(row[1] or "") < 1000
    ]
    docs = create_dataframe(
        spark,
        [
            *edge_cases,
            *enumerate([*texts_with_ties, "la " * 30, generate_text(300, 1)]),
        ],
        DOCS_SCHEMA,
    )
    actual = table_to_rows(
        with_fingerprints(docs.withColumn("fingerprint", lit(0)), winnowing)
    )
    assert len(actual) == len(edge_cases) + 42
    assert all(
        fingerprint == reference_fingerprint(text, winnowing)
        for _, text, fingerprint in actual
    )


def test_detects_shared_run_of_guaranteed_length_at_correct_offset(spark):
    winnowing, pairs = Winnowing(), []
    for seed in range(60):
        shared_run = words(winnowing.guaranteed_run, seed)
        first, second = (
            [*words(size, seed + size + 100), *shared_run, *words(9, size)]
            for size in (seed, 200 - seed)
        )
        pairs.append((seed, " ".join(first), ", ".join(second).replace("a", "A")))
    texts = create_dataframe(spark, pairs, "start int, a string, b string")
    fingerprints = texts.select(
        "start", winnowing.fingerprint(col("a")), winnowing.fingerprint(col("b"))
    )
    for start, matches in table_to_rows(
        fingerprints.toDF("start", "a", "b").select(
            "start", shared_kgrams(col("a"), col("b"))
        )
    ):
        offsets = {
            (a - start, b - 200 + start)
            for m in matches
            for a in m["in_first"]
            for b in m["in_second"]
        }
        assert any(a == b and 0 <= a < winnowing.window for a, b in offsets)


def test_jaccard_similarity_reflects_text_overlap(spark):
    shared_text, first_suffix, second_suffix = (
        generate_text(600, seed) for seed in range(3)
    )
    pairs = [
        (None, ""),
        (shared_text, shared_text),
        (shared_text, second_suffix),
        (shared_text, None),
        (f"{shared_text} {first_suffix}", f"{shared_text} {second_suffix}"),
    ]
    fingerprints = create_dataframe(spark, pairs, "a string, b string").select(
        *map(Winnowing().fingerprint, map(col, "ab"))
    )
    similarities = [
        value
        for (value,) in table_to_rows(
            fingerprints.toDF("a", "b").select(jaccard_similarity(col("a"), col("b")))
        )
    ]
    assert similarities == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.05)]


def test_handles_empty_input_and_plan_has_no_python_udf_or_shuffle(spark, data_root):
    assert with_fingerprints(create_dataframe(spark, [], DOCS_SCHEMA)).isEmpty()
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    plan = with_fingerprints(docs)._jdf.queryExecution().executedPlan().toString()
    assert not regex.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1

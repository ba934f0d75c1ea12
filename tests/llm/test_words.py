import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from molclaim.llm.alignment import lcs_length
from molclaim.llm.batches import iter_chunks, sum_over_texts
from molclaim.llm.words import Words, letters_and_digits, lower_case
from tests.llm.corpora import make_corpus


def reference_lcs_length(first, second):
    dp_row = np.zeros(len(second) + 1, int)
    for value in first:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (second == value))
        )
    return dp_row[-1]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbéÉ1 ,\n\u00a0数", max_size=30), min_size=1, max_size=5
    )
)
def test_hashes_match_iff_normalized_words_match(texts):
    for normalizer, pattern in (
        (lower_case, r"数|[^\s数]+"),
        (letters_and_digits, r"数|[^\W数]+"),
    ):
        expected = [re.findall(pattern, (text or "").lower()) for text in texts]
        actual = Words(pa.array(texts, pa.string()), normalizer)
        assert actual.counts.tolist() == list(map(len, expected))
        pairs = set(zip(sum(expected, []), actual.hashes().tolist()))
        assert (
            len(pairs) == len(dict(pairs)) == len({word_hash for _, word_hash in pairs})
        )


@given(
    *[st.lists(st.integers(0, 3), max_size=25).map(np.array)] * 2, st.integers(0, 25)
)
def test_banded_lcs_is_exact_at_or_above_min_length(first, second, min_length):
    expected = reference_lcs_length(first, second)
    actual = lcs_length(first, second, min_length)
    assert actual == expected if expected >= min_length else actual < min_length


def test_banded_lcs_handles_long_sequences():
    rng = np.random.default_rng(1)
    for alphabet_size, offset in ((3, 0), (5000, 0), (5000, 300)):
        first = rng.integers(alphabet_size, size=2500)
        second = np.insert(
            np.delete(first, rng.integers(2500, size=90)),
            rng.integers(2400, size=60),
            1,
        )[offset:]
        expected = reference_lcs_length(first, second)
        for pair in ((first, second), (second, first)):
            assert lcs_length(*pair, int(expected)) == expected
            assert lcs_length(*pair, int(expected) + 1) <= expected


def test_chunks_are_bounded_and_preserve_all_rows():
    texts = ["a" * size or None for size in (3, 0, 9, 40, 1, 1, 8, 8)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text", 10)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(filter(None, chunk[:-1]))) < 10 for chunk in chunks)


def test_sums_arrays_across_partitions(spark):
    def scale_range_by_row_count(text_chunks):
        return sum(map(len, text_chunks)) * np.arange(10_000)

    total = sum_over_texts(
        make_corpus(spark, ["a"] * 7).repartition(9),
        scale_range_by_row_count,
        (100, 100),
    )
    assert (total.ravel() == 7 * np.arange(10_000)).all()

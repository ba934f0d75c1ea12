"""Synthetic texts and small corpora for tests."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from tests.support import create_dataframe, table_to_rows

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu ñe ßa ço".split()
_FUNCTION_WORDS = "the of and to in a is that".split()


def words(num_words: int, seed: int) -> list[str]:
    """Generate random words: about 30% function words, the rest from a synthetic vocabulary of several thousand."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to a text."""
    rng, tokens = random.Random(seed), text.split()
    for i in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + 1] = rng.choice(
            [[f"x{seed}y{i}"], [], [tokens[position], f"z{seed}y{i}"]]
        )
    return " ".join(tokens)


def make_corpus(spark, texts):
    return create_dataframe(spark, list(enumerate(texts)), DOCS_SCHEMA)


def read_sample_rows(data_root: str, table_name: str, *columns: str) -> list[tuple]:
    return table_to_rows(
        pq.read_table(f"{data_root}/sf0.01/{table_name}.parquet"), *columns
    )


# Covers null, empty, blank and very long texts, a duplicate row, a duplicate ID, and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(60_000, 4)),
    (5, "Twice, to the letter."),
    (5, "Twice, to the letter."),
    (6, "One id"),
    (6, "and two texts: 数据 🙂 \x00 İ\u00a0\u2028!"),
    (None, generate_text(40, 7)),
    (None, None),
    (-(1 << 63), "?!"),
]

import base64
import hashlib
import os
import random
import sys
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from molclaim.llm import bpe, queries
from molclaim.llm.bpe_merges import RankQueue
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS, read_sample_rows
from tests.support import assert_same_rows, create_dataframe, table_to_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    ).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.load()


@given(
    st.lists(
        st.none() | st.integers(0, 300_000) | st.sampled_from([0, 63, 64, 4095, 4096])
    )
)
def test_rank_queue_pops_lowest_rank_with_all_positions(operations):
    queue, positions_by_rank = RankQueue(300_001), {}
    for position, rank in enumerate([*operations, *[None] * len(operations)]):
        assert bool(queue) == bool(positions_by_rank)
        if rank is not None:
            queue.push(rank, np.array([position]))
            positions_by_rank.setdefault(rank, []).append(position)
        elif positions_by_rank:
            lowest_rank, positions = queue.pop()
            assert (lowest_rank, positions.tolist()) == (
                min(positions_by_rank),
                positions_by_rank.pop(min(positions_by_rank)),
            )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("aaabbb ", max_size=40), min_size=1, max_size=4),
)
def test_merges_match_sequential_bpe_for_any_rank_order(tokens, texts):
    ranks = {
        token: rank
        for rank, token in enumerate([*BYTE_TOKENS, *map(str.encode, tokens)])
    }
    expected = list(map(make_tiktoken_encoder(ranks).encode_ordinary, texts))
    assert bpe.Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n's1")),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_character_classes_match_tiktoken():
    # In this vocabulary, "a", "1" and "!" each merge with the next byte if it is in the same pre-token.
    tokens = [
        *BYTE_TOKENS,
        *(prefix + byte for prefix in (b"a", b"1", b"!") for byte in BYTE_TOKENS),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    texts = [
        "".join(f"a{char}1{char}!{char}" for char in chunk)
        for chunk in batched(characters, 4096)
    ]
    ids = bpe.Tokenizer(ranks).encode(pa.array(texts))
    reference_encode = make_tiktoken_encoder(ranks).encode_ordinary
    assert [
        hex(ord(text[1]))
        for text, token_ids in zip(texts, ids)
        if not np.array_equal(token_ids.values, reference_encode(text))
    ] == []


def test_very_long_pre_tokens(tokenizer, expected_ids):
    texts = [
        "a" * 30_001,
        "=-" * 9_000,
        " " * 5_000,
        "".join(random.Random(1).choices("acgt", k=30_000)),
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )
    long_text = "".join(random.Random(2).choices("etaoinshrdlu", k=2_000_000))
    assert tokenizer.decode(tokenizer.encode(pa.array([long_text]))).to_pylist() == [
        long_text.encode()
    ]


@pytest.mark.parametrize("packed", [False, True])
def test_handles_edge_case_rows_and_column_name_collisions(
    spark, tokenizer, expected_ids, packed
):
    rows = [*EDGE_CASE_ROWS, (9, "<|endoftext|>")]
    docs = create_dataframe(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "'x' AS n_tokens", "1 AS Decoded", "map(1, 2)[1] AS `a.b`"
    )
    result = bpe.decode(bpe.encode(docs, tokenizer, packed=packed), tokenizer)
    assert result.columns == ["doc_id", "a.b", "n_tokens", "token_ids", "decoded"]
    expected = [
        (doc_id, 2, len(expected_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(table_to_rows(result.drop("token_ids")), expected)
    assert bpe.decode(
        bpe.encode(docs.where("doc_id = 0"), tokenizer, packed=packed), tokenizer
    ).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    ids = create_dataframe(
        spark,
        [(None,), ([-1],), ([64, 10**6],), ([64, None],), ([],), ([64],)],
        "token_ids array<int>",
    )
    assert_same_rows(
        table_to_rows(bpe.decode(ids, tokenizer), "decoded"),
        [(None,)] * 4 + [(b"",), (b"a",)],
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_round_trip_query(spark, data_root, expected_ids):
    def build_expected_row(doc_id, text):
        ids = np.array(expected_ids(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(*row)
        for row in read_sample_rows(data_root, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        table_to_rows(queries.bpe_round_trip(spark, f"{data_root}/sf0.01")), expected
    )

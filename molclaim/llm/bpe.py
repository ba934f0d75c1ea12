"""Byte-level BPE encoding and decoding of a corpus, in one pass and without a shuffle."""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import count
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from molclaim.llm.batches import with_computed_columns
from molclaim.llm.bpe_merges import MergeTable

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# Bytes of text per encoding batch. The distinct pre-tokens in a batch share one rank queue.
ENCODE_BATCH_BYTES = 6 << 20

# The vocabulary is broadcast to every executor. The largest public rank files are a tenth of this size.
_MAX_RANK_FILE_BYTES = 64 << 20

# Letters and digits added in Unicode 17 and 18. Splitting is pinned to Unicode 16, matching tiktoken,
# so that token ids do not depend on which of these versions the installed ``regex`` supports.
_NEWER_UNICODE_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_PATTERN = regex.compile(
    regex.sub(
        r"\s*(\w+)\s*",
        lambda match: chr(int(match[1], 16)),
        f"[{_NEWER_UNICODE_RANGES}]",
    )
)
# A code point that will never be assigned.
_NONCHARACTER = "\uffff"


class Tokenizer:
    """Byte-level BPE tokenizer defined by a ranked vocabulary and a pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._merges = MergeTable(ranks)
        self._splitter = regex.compile(pattern)
        if self._splitter.groups:
            raise ValueError("the split pattern must have no capturing groups")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(self._merges.none + 1)), pa.binary()
        )

    @classmethod
    def load(
        cls,
        name: str = MULTILINGUAL_RANKS,
        directory: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> Self:
        """Load a rank file (one Base64 token and rank per line) from ``directory``, by default ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > _MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text. Characters added after Unicode 16 count as neither letters nor digits."""
        texts = texts.fill_null("")
        for text, has_newer_unicode in zip(
            texts.to_pylist(),
            pc.match_substring_regex(texts, _NEWER_UNICODE_PATTERN.pattern).to_pylist(),
        ):
            if has_newer_unicode:
                yield [
                    text[slice(*match.span())]
                    for match in self._splitter.finditer(
                        _NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text)
                    )
                ]
            else:
                yield self._splitter.findall(text, concurrent=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Pre-tokens are deduplicated so that each is encoded only once."""
        pre_token_indices: dict[str, int] = defaultdict(count().__next__)
        occurrences, offsets = array("i"), [0]
        for pre_tokens in self.split(texts):
            occurrences.extend(map(pre_token_indices.__getitem__, pre_tokens))
            offsets.append(len(occurrences))
        ids = self._merges.encode(
            [pre_token.encode() for pre_token in pre_token_indices]
        ).take(np.asarray(occurrences))
        return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return self.encode(texts).value_lengths().to_numpy()

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = self._merges.none
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.append(0, np.cumsum(id_lists.value_lengths().fill_null(0)))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    packed: bool = False,
    verified: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``token_ids``; ``packed`` ids are little-endian 32-bit integers.

    Texts are never truncated, and a null or empty text has no tokens. Strings that look like special tokens
    are encoded as ordinary text. Rank ties are merged leftmost first. Rows are encoded independently, so
    duplicates are preserved. Other columns pass through unless their names collide with an output column.

    If ``verified``, the ids are decoded in the same pass, and ``round_trips`` indicates whether they match the text.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_chunk(texts: pa.Array) -> list[pa.Array]:
        ids = broadcast_tokenizer.value.encode(texts)
        columns = [
            ids.value_lengths().cast(pa.int64()),
            _pack_token_ids(ids) if packed else ids,
        ]
        if verified:
            columns.append(
                pc.equal(
                    broadcast_tokenizer.value.decode(ids),
                    texts.fill_null("").cast(pa.binary()),
                )
            )
        return columns

    fields_ddl = (
        f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        + ", round_trips boolean" * verified
    )
    return with_computed_columns(
        docs, "text", encode_chunk, fields_ddl, chunk_size=ENCODE_BATCH_BYTES
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a new binary column, ``decoded``.

    The output is binary because a slice of the ids may end mid-character. It is null if ``token_ids`` is null,
    or if any id is null, truncated or out of vocabulary. Rows and other columns are preserved as in ``encode``.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_chunk(ids: pa.Array) -> list[pa.Array]:
        return [
            broadcast_tokenizer.value.decode(
                ids if pa.types.is_list(ids.type) else _unpack_token_ids(ids)
            )
        ]

    return with_computed_columns(
        encoded_df, "token_ids", decode_chunk, "decoded binary", keep_source=True
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.BinaryArray:
    buffers = (4 * ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    id_lists = [
        None if ids is None or len(ids) % 4 else np.frombuffer(ids, "<i4")
        for ids in packed.to_pylist()
    ]
    return pa.array(id_lists, pa.list_(pa.int32()))

"""Operations on 1024-bit vectors stored as sixteen 64-bit words, in SQL array columns or numpy matrices.

The SQL comparisons are unrolled word by word because, unlike a higher-order function, an unrolled expression is
compiled into the enclosing join's generated code. The JVM does not JIT-compile methods over 8,000 bytes, a limit
that a few dozen array subscripts reach, so joins that score pairs take each word as a separate column.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from molclaim.functions.chemistry.features import FINGERPRINT_WORDS

_WORDS = range(FINGERPRINT_WORDS)


def unpack_words_sql(vector: str, prefix: str) -> list[str]:
    """Return SQL expressions that unpack a vector's words into columns ``<prefix>_0``, ``<prefix>_1`` and so on."""
    return [f"nvl({vector}[{word}], 0) AS {prefix}_{word}" for word in _WORDS]


def shared_bit_count_sql(left_prefix: str, right_prefix: str) -> str:
    """Return SQL that counts the bits set in both unpacked vectors."""
    return " + ".join(
        f"bit_count({left_prefix}_{word} & {right_prefix}_{word})" for word in _WORDS
    )


def is_subset_sql(left: str, right: str) -> str:
    """Return a SQL predicate that checks whether every bit set in ``left`` is also set in ``right``."""
    return " AND ".join(f"({left}[{word}] & ~{right}[{word}]) = 0" for word in _WORDS)


def xor_fold_sql(vector: str, num_words: int) -> list[str]:
    """Return SQL expressions that XOR-fold a vector to ``num_words`` words.

    The Hamming distance between two folded vectors is a lower bound on the distance between the originals.
    """
    return [
        " ^ ".join(f"{vector}[{word}]" for word in _WORDS[start::num_words])
        for start in range(num_words)
    ]


def constant_array_sql(values: Iterable[int]) -> str:
    """Return SQL for a constant array, such as one value per bit.

    Spark plans a single string literal much faster than a thousand separate literals.
    """
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)"


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert Arrow bit vectors to a matrix with one row per vector and one column per word."""
    return vectors.flatten().to_numpy().view(np.uint64).reshape(-1, FINGERPRINT_WORDS)


def xor_fold_matrix(matrix: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold each vector like ``xor_fold_sql``, returning one row per folded word and one column per vector."""
    return np.ascontiguousarray(
        np.bitwise_xor.reduce(matrix.reshape(len(matrix), -1, num_words), axis=1).T
    )

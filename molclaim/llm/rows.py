"""Row keys for corpora with null or duplicate ids, and key-based filters that avoid shuffling the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import left, lit, nvl, sha2, struct, unhex

from molclaim.runtime.sized import SizedTable


def text_digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 digest, or empty bytes for null text."""
    return nvl(unhex(left(sha2(text, 256), lit(32))), lit(b""))


def row_key(docs: DataFrame) -> Column:
    """Build a null-safe join key from the id and text digest. The struct is never null, and null ids compare equal."""
    return struct(
        docs["doc_id"].alias("doc_id"), text_digest(docs["text"]).alias("digest")
    )


def semi_join_keys(docs: DataFrame, key: Column, keys: SizedTable) -> DataFrame:
    """Keep rows whose key is in the single-column table ``keys``."""
    return _join_on_key(docs, key, keys, "left_semi")


def anti_join_keys(docs: DataFrame, key: Column, keys: SizedTable) -> DataFrame:
    """Drop rows whose key is in the single-column table ``keys``. Shuffles only if it is too large to broadcast."""
    return _join_on_key(docs, key, keys, "left_anti") if keys.count else docs


def _join_on_key(docs: DataFrame, key: Column, keys: SizedTable, how: str) -> DataFrame:
    lookup = keys.for_join()
    return docs.join(lookup, key == lookup[0], how)

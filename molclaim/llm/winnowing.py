"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken 2003), using only native Spark expressions.

A fingerprint is an array of ``(position, hash)`` holding the minimum-hash k-gram of every ``window`` consecutive
k-grams, taking the rightmost on ties. Two texts that share a run of ``k + window - 1`` tokens are guaranteed to
share an entry within that run, and shared runs shorter than ``k`` tokens are not detected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_union,
    bitwise_not,
    coalesce,
    col,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

# Token patterns for lowercased text. Kana and ideographs are written without spaces, so each counts as one word.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"
CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"

_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class Winnowing:
    """Winnowing fingerprinter. ``unit`` is the regex that matches one token; positions are zero-based token indices."""

    k: int = 5
    window: int = 8
    unit: str = WORD_PATTERN

    def __post_init__(self):
        if min(self.k, self.window) < 1:
            raise ValueError("k and window must be at least 1")

    @property
    def guaranteed_run(self) -> int:
        """The minimum length, in tokens, at which a shared run is guaranteed to be detected."""
        return self.k + self.window - 1

    def gram_hashes(self, text: Column) -> Column:
        """Return the rolling hash of each k-gram, using a multiplication-free cyclic polynomial (Cohen 1997).

        A text with fewer than ``k`` tokens yields one hash, and a text with no tokens yields none.
        """
        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.unit), 0)
        return _aggregate_sliding_windows(
            transform(tokens, lambda token: xxhash64(token)),
            self.k,
            _combine_rolling_hashes,
        )

    def fingerprint(self, text: Column) -> Column:
        """Return the full text's fingerprint, ordered by position. Fewer than ``window`` k-grams count as one window."""

        def select_window_minima(hashes: Column) -> Column:
            # Store the inverted position in the low bits, so ties go to the rightmost hash and its position is recoverable.
            keys = transform(
                hashes,
                lambda value, position: value.bitwiseOR(_POSITION_MASK).bitwiseXOR(
                    position
                ),
            )
            minima = array_distinct(
                _aggregate_sliding_windows(
                    keys, self.window, lambda head, tail, _: least(head, tail)
                )
            )
            positions = transform(
                minima,
                lambda key: bitwise_not(key).bitwiseAND(_POSITION_MASK).cast("int"),
            )
            return transform(
                positions,
                lambda position: struct(
                    position.alias("position"), hashes[position].alias("hash")
                ),
            )

        return _evaluate_once(self.gram_hashes(text), select_window_minima)


def with_fingerprints(
    docs: DataFrame,
    winnowing: Winnowing = Winnowing(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text_col`` as ``output_col``, replacing any existing column with that name.

    Null, empty or tokenless text yields an empty fingerprint, and long text is not truncated. Rows are processed
    independently: duplicates are preserved, and nulls in other columns have no effect.
    """
    return docs.withColumn(output_col, winnowing.fingerprint(col(text_col)))


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of the hashes in two fingerprints, or 1 if both are empty."""
    first, second = first["hash"], second["hash"]
    intersection_size = F.size(array_intersect(first, second))
    union_size = F.size(array_union(first, second))
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def shared_kgrams(first: Column, second: Column) -> Column:
    """Return each ``hash`` common to both fingerprints, with its positions in ``in_first`` and ``in_second``."""

    def tag_with_side(fingerprint: Column, side: int) -> Column:
        return transform(
            fingerprint,
            lambda entry: struct(
                entry.hash.alias("hash"),
                lit(side).alias("side"),
                entry.position.alias("at"),
            ),
        )

    def group_by_hash(entries: Column) -> Column:
        ends = transform(
            entries,
            lambda entry, i: when(
                ~entry.hash.eqNullSafe(get(entries, i + 1).hash), i + 1
            ),
        )

        def slice_group(ends: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            return F.slice(entries, start + 1, ends[i] - start)

        return _evaluate_once(
            array_compact(ends),
            lambda ends: transform(ends, lambda _, i: slice_group(ends, i)),
        )

    def build_match(group: Column) -> Column:
        in_first, in_second = (
            F.filter(group, lambda entry: entry.side == side).at for side in (0, 1)
        )
        return struct(
            group[0].hash.alias("hash"),
            in_first.alias("in_first"),
            in_second.alias("in_second"),
        )

    groups = _evaluate_once(
        sort_array(concat(tag_with_side(first, 0), tag_with_side(second, 1))),
        group_by_hash,
    )
    return transform(
        F.filter(groups, lambda group: group[0].side != element_at(group, -1).side),
        build_match,
    )


def _combine_rolling_hashes(head: Column, tail: Column, tail_length: int) -> Column:
    """Combine the rolling hashes of two adjacent sequences into the hash of their concatenation."""
    rotation = tail_length % 64
    return (
        shiftleft(head, rotation)
        .bitwiseOR(shiftrightunsigned(head, 64 - rotation))
        .bitwiseXOR(nvl(tail, lit(0)))
    )


def _aggregate_sliding_windows(
    values: Column, window_size: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Aggregate each sliding window of ``window_size`` values, or the whole array if it is shorter.

    ``combine`` merges the aggregates of a window's head and tail, given the tail's length; a tail past the end of
    the array is null. The window size doubles on each pass, so large windows cost little more than small ones.
    """

    def merge_windows(
        heads: Column, tails: Column, head_length: int, tail_length: int
    ) -> Column:
        shifted = F.slice(tails, head_length + 1, F.size(tails))
        return zip_with(
            heads, shifted, lambda head, tail: combine(head, tail, tail_length)
        )

    def aggregate_windows(elements: Column, size: int) -> Column:
        if size == 1:
            return elements
        if size % 2:
            return merge_windows(
                aggregate_windows(elements, size - 1), elements, size - 1, 1
            )
        return _evaluate_once(
            aggregate_windows(elements, size // 2),
            lambda halves: merge_windows(halves, halves, size // 2, size // 2),
        )

    def aggregate_full_windows(elements: Column) -> Column:
        return F.slice(
            aggregate_windows(elements, window_size),
            1,
            greatest(F.size(elements) - window_size + 1, lit(1)),
        )

    return _evaluate_once(values, aggregate_full_windows)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark re-evaluates expressions captured by a lambda per element."""
    return transform(array(value), func)[0]

"""Joins that handle heavily skewed keys.

A solvent can appear in a third of all patents, and one request can match half the corpus. Tables are
therefore measured before being broadcast, and hot keys in shuffle joins are salted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import (
    TILE_ROWS,
    repartition_if_small,
    partition_count_for_rows,
)
from molclaim.runtime.sized import SizedTable

TILE_COLUMNS = ("left_slice", "right_slice")

_MAX_PUSHDOWN_KEYS = 100


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a computed lookup table, with one row per key, for a join with skewed data.

    The table is materialized and measured, then broadcast if small enough. Otherwise both sides of the join
    are plain shuffles, the only plan shape in which adaptive query execution (AQE) splits a hot key.
    """
    return SizedTable.write(df).for_join()


def push_down_key_filter(df: DataFrame, keys: SizedTable, column: str) -> DataFrame:
    """Push the keys down to the scan as a filter if there are few enough. The caller must still join."""
    if keys.count > _MAX_PUSHDOWN_KEYS:
        return df
    return df.where(
        col(column).isin(
            list({row[column] for row in keys.rows.select(column).collect()})
        )
    )


def prefilter_by_keys(df: DataFrame, keys: SizedTable) -> DataFrame:
    """Drop rows with no matching key if that requires no shuffle. The caller must still join."""
    return semi_join(df, keys) if keys.fits_broadcast else df


def semi_join(df: DataFrame, keys: SizedTable) -> DataFrame:
    """Return rows that match any of the keys, deduplicating the keys before a shuffle join."""
    join_keys = keys if keys.fits_broadcast else keys.shrunk_to(keys.rows.distinct())
    return df.join(join_keys.for_join(), keys.rows.columns, "left_semi")


def join_many_to_many(
    df: DataFrame, other: SizedTable, keys: Sequence[str], *, costly: bool = False
) -> DataFrame:
    """Run a many-to-many inner join, broadcasting ``other`` if it fits and using a tiled join otherwise.

    Set ``costly`` if ``df`` is expensive to recompute, so it is materialized before a tiled join reads it twice.
    """
    if not other.fits_broadcast:
        return tiled_join(materialize(df) if costly else df, other.rows, keys)
    may_fan_out = other.count > TILE_ROWS.of(df.sparkSession)
    return (repartition_if_small(df) if may_fan_out else df).join(
        other.for_join(), list(keys)
    )


def join_many_to_one(
    df: DataFrame, lookup: SizedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup with one row per key, broadcasting it if it fits and salting hot keys otherwise.

    Unlike a join with ``prepare_lookup``, this does not rely on AQE, but it may read ``df`` twice.
    """
    if lookup.fits_broadcast:
        return df.join(lookup.for_join(), key, how)
    return tiled_join(df, lookup.rows, [key], how)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on salted keys, limiting each task to roughly ``TILE_ROWS`` rows per key from each side.

    A left join requires ``right`` to have one row per key, since left rows are replicated otherwise.
    The partition count scales with the row count, so the per-task sort size does not grow with the tables.
    """
    skewed_keys, row_count = _find_skewed_keys(left, right, keys)
    salted_keys = [*keys, *TILE_COLUMNS]
    num_partitions = partition_count_for_rows(left.sparkSession, row_count)
    left, right = (
        side.repartition(num_partitions, *salted_keys)
        for side in salt_join_keys(left, right, keys, skewed_keys)
    )
    return left.join(right.hint("merge"), salted_keys, how).drop(*TILE_COLUMNS)


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the skewed keys with their slice counts per side, and the total row count of both inputs."""
    tile_rows = TILE_ROWS.of(left.sparkSession)
    observation = Observation()
    all_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false AS is_left")
    )
    skewed_keys = prepare_lookup(
        all_keys.groupBy(*keys)
        .agg(
            expr(f"ceil(count_if(is_left) / {tile_rows}) AS left_slices"),
            expr(f"ceil(count_if(NOT is_left) / {tile_rows}) AS right_slices"),
            expr("count(*) AS key_rows"),
        )
        .observe(observation, expr("nvl(sum(key_rows), 0) AS rows"))
        .where("left_slices > 1 OR right_slices > 1")
        .drop("key_rows")
    )
    return skewed_keys, observation.get["rows"]


def salt_join_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join by adding ``TILE_COLUMNS`` as extra join keys that split up skewed keys.

    Each side of a skewed key is hashed into slices of about ``TILE_ROWS`` rows, and each slice is replicated
    once per slice of the other side, so every pair of rows still joins exactly once. Both inputs are
    read twice unless precomputed ``skewed_keys`` are provided.
    """
    if skewed_keys is None:
        skewed_keys, _ = _find_skewed_keys(left, right, keys)

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(skewed_keys, list(keys), "left").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64({', '.join(df.columns)}), greatest({side}_slices, 1))) AS {side}_slice",
            f"explode(sequence(0, int(greatest({other_side}_slices, 1)) - 1)) AS {other_side}_slice",
        )

    return add_salt(left, "left", "right"), add_salt(right, "right", "left")

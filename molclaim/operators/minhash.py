"""Approximate Tanimoto joins using MinHash LSH, for thresholds too low for an exact join to prune effectively.

A few pairs are missed, but every returned pair has its exact score. The hashes use a fixed seed, so
results are deterministic.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from molclaim.functions.bit_vectors import (
    xor_fold_sql,
    shared_bit_count_sql,
    unpack_words_sql,
)
from molclaim.functions.chemistry.features import FINGERPRINT_BITS
from molclaim.operators.similarity import ROUNDING_TOLERANCE
from molclaim.operators.skew import tiled_join
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import default_partition_count
from molclaim.runtime.shipping import ship_package

_FOLD_WORDS = 3


def with_minhash_bands(
    df: DataFrame, num_bands: int = 48, hashes_per_band: int = 5
) -> DataFrame:
    """Add the MinHash ``bands`` of each fingerprint and materialize the result.

    Two fingerprints of similarity s share a band with probability 1 - (1 - s^hashes_per_band)^num_bands:
    by default 98% at 0.6, 100% at 1, and 0.4% at the 0.15 typical of unrelated compounds.
    """
    ship_package(df.sparkSession)

    @arrow_udf("array<bigint>")
    def compute_band_keys(bits: pa.Array) -> pa.Array:
        rng = np.random.RandomState(0)
        permutations = [
            rng.permutation(FINGERPRINT_BITS)
            for _ in range(num_bands * hashes_per_band)
        ]
        bit_ranks = np.stack(permutations, axis=1).astype(np.uint16)
        signatures = np.stack(
            [bit_ranks[row].min(axis=0) for row in bits.to_numpy(zero_copy_only=False)]
        )
        weights = rng.randint(
            1 << 62, size=(num_bands, hashes_per_band), dtype=np.int64
        )
        keys = ((signatures.reshape(-1, num_bands, hashes_per_band) + 1) * weights).sum(
            axis=2
        )
        return pa.ListArray.from_arrays(
            np.arange(len(bits) + 1, dtype=np.int32) * num_bands, keys.ravel()
        )

    repartitioned = df.repartition(default_partition_count(df.sparkSession))
    return materialize(
        repartitioned.withColumn("bands", compute_band_keys("bits")).drop("bits")
    )


def approx_similarity_join(
    left: DataFrame,
    right: DataFrame,
    id_column: str,
    threshold: float,
    condition: str = "true",
) -> DataFrame:
    """Return the id pairs ``a`` and ``b`` that share a band and meet the threshold, with their ``tanimoto`` score.

    Both inputs must come from ``with_minhash_bands``. The band join carries only XOR-folded fingerprints, which
    prune nearly all false positives. Full fingerprints are joined back for the remaining distinct pairs.
    """

    def explode_bands(df: DataFrame, side: str) -> DataFrame:
        fold_exprs = (
            f"{fold} AS {side}_fold{i}"
            for i, fold in enumerate(xor_fold_sql("fingerprint", _FOLD_WORDS))
        )
        projected = df.selectExpr(
            f"{id_column} AS {side}", f"bit_count AS {side}_size", *fold_exprs, "bands"
        )
        return projected.selectExpr("* EXCEPT (bands)", "explode(bands) AS band")

    folded_distance = " + ".join(
        f"bit_count(a_fold{i} ^ b_fold{i})" for i in range(_FOLD_WORDS)
    )
    max_distance = (
        f"(a_size + b_size) * {(1 - threshold) / (1 + threshold) + ROUNDING_TOLERANCE}D"
    )
    return (
        tiled_join(explode_bands(left, "a"), explode_bands(right, "b"), ["band"])
        .where(f"({condition}) AND {folded_distance} <= {max_distance}")
        .select("a", "b", "a_size", "b_size")
        .distinct()
        .join(
            left.selectExpr(
                f"{id_column} AS a", *unpack_words_sql("fingerprint", "a_word")
            ),
            "a",
        )
        .join(
            right.selectExpr(
                f"{id_column} AS b", *unpack_words_sql("fingerprint", "b_word")
            ),
            "b",
        )
        # Exploding a single-element array stops Spark from inlining the long sum into the filter below.
        .selectExpr(
            "*",
            f"explode(array({shared_bit_count_sql('a_word', 'b_word')})) AS shared_bits",
        )
        .selectExpr(
            "a", "b", "shared_bits / (a_size + b_size - shared_bits) AS tanimoto"
        )
        .where(col("tanimoto") >= threshold)
    )

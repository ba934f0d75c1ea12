"""Approximate statistics using sketches that stay small regardless of input size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    when,
    year,
)

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_REGISTER_BITS = 14


def build_file_sketches(lines: DataFrame) -> DataFrame:
    """Count clean lines and build HyperLogLog sketches of compounds and patents per file, year and section."""
    return lines.groupBy(
        "file_name", year("pub_date").alias("pub_year"), "field_code"
    ).agg(
        expr("count(*) AS lines"),
        hll_sketch_agg("compound_id", _REGISTER_BITS).alias("compound_sketch"),
        hll_sketch_agg("patent_num", _REGISTER_BITS).alias("patent_sketch"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge file sketches to estimate distinct compounds and patents per year and section.

    A year or section of 0 marks the total across all years or sections.
    """
    merged = sketches.cube("pub_year", "field_code").agg(
        expr("sum(lines) AS lines"),
        expr("hll_sketch_estimate(hll_union_agg(compound_sketch)) AS compounds"),
        expr("hll_sketch_estimate(hll_union_agg(patent_sketch)) AS patents"),
    )
    return merged.where("lines > 0").fillna(0, ["pub_year", "field_code"])


def find_frequent_compounds(lines: DataFrame, inverse_support: int = 200) -> DataFrame:
    """Find compounds that appear on at least ``1 / inverse_support`` of the lines, without counting every compound.

    The first pass keeps a fixed number of counters per task (Karp, Shenker and Papadimitriou 2003) and
    yields a superset of the frequent compounds. The second pass counts only those candidates.
    """
    compound_ids = lines.select("compound_id")
    candidates = compound_ids.freqItems(
        ["compound_id"], 1 / (2 * inverse_support)
    ).first()[0]
    candidate_id = when(col("compound_id").isin(candidates), col("compound_id"))
    return (
        compound_ids.groupBy(candidate_id.alias("compound_id"))
        .agg(expr("count(*) AS lines"))
        # At most 2 * inverse_support candidates, plus one row for all other compounds.
        .selectExpr(
            "collect_list(struct(compound_id, lines)) AS counts",
            "sum(lines) AS total_lines",
        )
        .selectExpr("inline(counts)", "total_lines")
        .where(f"compound_id IS NOT NULL AND lines * {inverse_support} >= total_lines")
    )


def estimate_frequency_quantiles(
    mentions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``freq`` per section, with a rank error of at most 0.05%."""
    fractions = lit([percentile / 100 for percentile in percentiles])
    summary = mentions.groupBy("field_code").agg(
        expr("count(*) AS mentions"),
        percentile_approx("freq", fractions, 2000).alias("freq"),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)).alias("pct"), "freq"))
    return summary.select("field_code", "mentions", pairs).select(
        "field_code", "pct", "mentions", "freq"
    )

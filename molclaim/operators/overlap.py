"""Exact set-overlap joins on claims: patents that share compounds, and compounds that share patents.

A naive self-join would be quadratic on hot keys, such as a solvent or a patent with a huge claim set, so both
joins use prefix filtering (Chaudhuri, Ganti and Kaushik 2006). Elements are sorted by ascending frequency, and a
set's most frequent elements, too few to produce a match on their own, are never used as join keys.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, row_number

from molclaim.model import claims
from molclaim.operators.graphs import connected_components
from molclaim.operators.ordering import with_row_number
from molclaim.operators.skew import (
    prepare_lookup,
    join_many_to_many,
    join_many_to_one,
    tiled_join,
)
from molclaim.operators.twins import Twins, group_twins
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import run_concurrently
from molclaim.runtime.sized import SizedTable

MIN_SHARED_COMPOUNDS = 3
MIN_JACCARD = Fraction(7, 10)


def find_co_claimed_pairs(mentions: DataFrame, min_patents: int = 5) -> DataFrame:
    """Return the compound pairs claimed together by at least ``min_patents`` patents, with their lift.

    A compound's ``min_patents - 1`` largest patents form its tail and the rest its prefix. A frequent pair must
    share a patent in both prefixes, so candidates come from joining prefixes, and tails are looked up afterwards.
    """
    claimed = claims(mentions).select("compound_id", "patent_id")
    patent_sizes, frequent_compounds = run_concurrently(
        mentions.sparkSession,
        lambda: SizedTable.write(
            claimed.groupBy("patent_id").agg(expr("count(*) AS size"))
        ),
        lambda: SizedTable.write(
            claimed.groupBy("compound_id").count().where(f"count >= {min_patents}")
        ),
    )
    postings = join_many_to_one(claimed, frequent_compounds, "compound_id").join(
        patent_sizes.for_join(), "patent_id"
    )
    postings = materialize(
        postings.selectExpr(
            "compound_id", "patent_id", "count", "struct(size, patent_id) AS place"
        )
    )
    tails = SizedTable.write(_build_patent_tails(postings, min_patents - 1))

    prefixes = join_many_to_one(
        postings, tails.select("compound_id", "last_head"), "compound_id"
    ).where("place <= last_head")
    join_sides = (
        prefixes.selectExpr("patent_id", f"compound_id AS compound_{side}")
        for side in "ab"
    )
    pairs = (
        tiled_join(*join_sides, ["patent_id"])
        .where("compound_a < compound_b")
        .groupBy("compound_a", "compound_b")
        .agg(expr("count(*) AS in_heads"))
    )
    return (
        _count_with_tails(pairs, tails.rows, postings)
        .where(f"patents >= {min_patents}")
        .withColumn(
            "lift",
            expr(f"patents * {patent_sizes.count}D / (double(patents_a) * patents_b)"),
        )
        .select("compound_a", "compound_b", "patents", "patents_a", "patents_b", "lift")
    )


def _build_patent_tails(postings: DataFrame, tail_length: int) -> DataFrame:
    """Return each compound's patent ``count``, its ``tail`` patent ids, and the sort key of its last prefix patent."""
    largest_first = Window.partitionBy("compound_id").orderBy(desc("place"))
    return (
        postings.withColumn("from_end", row_number().over(largest_first))
        .where(f"from_end <= {tail_length + 1}")
        .groupBy("compound_id", "count")
        .agg(expr("sort_array(collect_list(place)) AS ends"))
        .selectExpr(
            "compound_id",
            "count",
            f"slice(ends.patent_id, 2, {tail_length}) AS tail",
            "ends[0] AS last_head",
        )
    )


def _count_with_tails(
    pairs: DataFrame, tails: DataFrame, postings: DataFrame
) -> DataFrame:
    """Count each pair's shared ``patents``. Any missed by the prefix join are in the tail that starts earlier."""
    for side in "ab":
        side_tails = tails.toDF(
            f"compound_{side}", f"patents_{side}", f"tail_{side}", f"last_head_{side}"
        )
        pairs = pairs.join(side_tails, f"compound_{side}")
    pair_columns = ["compound_a", "compound_b", "patents_a", "patents_b", "in_heads"]
    probes = pairs.selectExpr(
        *pair_columns,
        "if(last_head_a < last_head_b, compound_b, compound_a) AS compound_id",
        "explode_outer(if(last_head_a < last_head_b, tail_a, tail_b)) AS patent_id",
    )
    joined = probes.join(postings, ["compound_id", "patent_id"], "left")
    return joined.groupBy(*pair_columns).agg(expr("in_heads + count(place) AS patents"))


def _find_overlapping_sets(
    mentions: DataFrame, min_shared: int, min_jaccard: Fraction
) -> tuple[Twins, DataFrame]:
    """Return patents grouped by identical claim set, and the pairs of sets that meet both overlap thresholds."""
    claimed = claims(mentions).select("patent_id", "compound_id")
    # Identify each set by its size and a 128-bit digest to avoid collecting it into a single row.
    digests = claimed.groupBy("patent_id").agg(
        expr("count(*) AS size"),
        expr("bit_xor(xxhash64(1, compound_id)) AS digest_1"),
        expr("bit_xor(xxhash64(2, compound_id)) AS digest_2"),
        expr("bit_xor(shiftleft(1L, hash(compound_id))) AS fold"),
    )
    claim_sets, compound_counts = run_concurrently(
        mentions.sparkSession,
        lambda: group_twins(
            materialize(digests.where(f"size >= {min_shared}")), "patent_id"
        ),
        lambda: SizedTable.write(claimed.groupBy("compound_id").count()),
    )
    distinct_sets = claim_sets.groups.select(
        "size", "fold", patent_id="twin_id"
    ).for_join()
    elements = join_many_to_one(claimed, compound_counts, "compound_id").join(
        distinct_sets, "patent_id"
    )
    candidates = SizedTable.write(
        _find_candidate_pairs(elements, min_shared, min_jaccard)
    )
    pairs = (
        join_many_to_many(claimed.toDF("b", "compound_id"), candidates, ["b"])
        .join(claimed.toDF("a", "compound_id"), ["a", "compound_id"])
        .groupBy(*candidates.rows.columns)
        .agg(expr("count(*) AS shared"))
        .where(
            f"shared >= {min_shared} AND {_jaccard_threshold_sql('shared', min_jaccard)}"
        )
    )
    return claim_sets, pairs.selectExpr(
        "a", "b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
    )


def _find_candidate_pairs(
    elements: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return pairs of sets ``a`` and ``b`` (the smaller) that pass the prefix filter and the ``fold`` bitmap filter."""
    elements = with_row_number(
        elements, "position", ["patent_id"], ["count", "compound_id"]
    )

    def select_prefixes(side: str, min_overlap: Fraction) -> DataFrame:
        in_prefix = f"(size - position + 1) * {min_overlap.denominator} >= size * {min_overlap.numerator}"
        join_keys = elements.where(
            f"count > 1 AND size - position + 1 >= {min_shared} AND {in_prefix}"
        )
        return join_keys.selectExpr(
            "compound_id",
            f"patent_id AS {side}",
            f"size AS size_{side}",
            f"fold AS fold_{side}",
        )

    # The smaller set needs a higher overlap ratio. Bitmap Hamming distance is at most the symmetric difference size.
    return (
        tiled_join(
            select_prefixes("a", min_jaccard),
            select_prefixes("b", 2 * min_jaccard / (1 + min_jaccard)),
            ["compound_id"],
        )
        .where("size_b < size_a OR size_b = size_a AND b < a")
        .where(
            _jaccard_threshold_sql(
                "least(size_b, (size_a + size_b - bit_count(fold_a ^ fold_b)) div 2)",
                min_jaccard,
            )
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def _jaccard_threshold_sql(overlap_sql: str, threshold: Fraction) -> str:
    """Build an integer-only SQL predicate for whether sets of ``size_a`` and ``size_b`` meet the Jaccard threshold."""
    return f"{overlap_sql} * {threshold.denominator} >= (size_a + size_b - {overlap_sql}) * {threshold.numerator}"


def find_overlapping_patents(
    mentions: DataFrame,
    min_shared: int = MIN_SHARED_COMPOUNDS,
    min_jaccard: Fraction = MIN_JACCARD,
) -> DataFrame:
    """Return the patent pairs whose sets of claimed compounds meet ``min_shared`` and ``min_jaccard``."""
    claim_sets, pairs = _find_overlapping_sets(mentions, min_shared, min_jaccard)
    return claim_sets.member_pairs(pairs, "size", "1D").toDF(
        "patent_a", "patent_b", "shared", "jaccard"
    )


def build_patent_families(mentions: DataFrame, patents: DataFrame) -> DataFrame:
    """Group patents into families linked by ``find_overlapping_patents``, with each family's latest in-force expiry.

    ``patents`` must have the columns added by ``with_patent_status``.
    """
    matched_mentions = mentions.join(patents, "patent_id", "left_semi")
    claim_sets, pairs = _find_overlapping_sets(
        matched_mentions, MIN_SHARED_COMPOUNDS, MIN_JACCARD
    )
    components = claim_sets.members.join(
        connected_components(pairs).toDF("twin_id", "component"), "twin_id", "left"
    )
    members = patents.join(components, "patent_id", "left").selectExpr(
        "patent_num",
        "pub_date",
        "if(in_force, expiry_date, NULL) AS ends",
        "coalesce(component, twin_id, patent_id) AS family",
    )
    members = materialize(members)
    family_stats = members.groupBy("family").agg(
        expr("min(patent_num) AS family_num"),
        expr("count(*) AS family_size"),
        expr("min(pub_date) AS first_pub"),
        expr("max(ends) AS last_expiry"),
    )
    return members.join(prepare_lookup(family_stats), "family").select(
        "patent_num", *family_stats.columns[1:]
    )

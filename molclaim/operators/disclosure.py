"""When, where and how prominently patents mention compounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, ln, row_number

from molclaim.model import CLAIMS_FIELD, Warehouse, claims
from molclaim.operators.molecules import (
    EXACT_INDEX,
    SUBSTRUCTURE_INDEX,
    SUBSTRUCTURE_QUERY,
    parse_valid_molecules,
    ensure_properties,
)
from molclaim.operators.ordering import with_running_sums
from molclaim.operators.skew import prepare_lookup, join_many_to_many, join_many_to_one
from molclaim.operators.substructure import count_paths, find_substructure_matches
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import run_concurrently
from molclaim.runtime.sized import SizedTable

_SECTION_COLUMNS = {
    1: "in_description",
    2: "in_claims",
    3: "in_abstract",
    4: "in_title",
    5: "in_image",
    6: "in_attachment",
}


def first_disclosures(warehouse: Warehouse) -> DataFrame:
    """Find the first patents to mention and to claim each compound, breaking ties by smallest patent number."""
    disclosures = warehouse.dated_mentions.groupBy("compound_id").agg(
        expr("min(struct(pub_date, patent_num)) AS mention"),
        expr(
            f"min(struct(pub_date, patent_num)) FILTER (WHERE field_code = {CLAIMS_FIELD}) AS claim"
        ),
        expr(
            f"max(pub_date) FILTER (WHERE field_code = {CLAIMS_FIELD}) AS last_claim_pub"
        ),
    )
    return disclosures.selectExpr(
        "compound_id",
        "mention.patent_num AS first_patent",
        "mention.pub_date AS first_pub",
        "claim.patent_num AS first_claim_patent",
        "claim.pub_date AS first_claim_pub",
        "last_claim_pub",
        "datediff(date(claim.pub_date), date(mention.pub_date)) AS lag_days",
    )


def aggregate_by_patent_and_compound(mentions: DataFrame) -> DataFrame:
    """Return ``total_freq``, the number of ``sections`` and a 0/1 flag per section for each patent and compound."""
    return mentions.groupBy("patent_id", "compound_id").agg(
        expr("sum(freq) AS total_freq"),
        expr("count(*) AS sections"),
        *(
            expr(f"count_if(field_code = {code}) AS {name}")
            for code, name in _SECTION_COLUMNS.items()
        ),
    )


def section_profiles(mentions: DataFrame) -> DataFrame:
    """Count the patents mentioning each compound by section, which helps distinguish inventions from solvents."""
    profiles = (
        aggregate_by_patent_and_compound(mentions)
        .groupBy("compound_id")
        .agg(
            expr("count(*) AS patents"),
            *(
                expr(f"sum({name}) AS {name}")
                for name in ("total_freq", *_SECTION_COLUMNS.values())
            ),
            expr("count_if(in_claims = sections) AS claims_only"),
        )
    )
    return profiles.selectExpr("*", "in_claims / patents AS claim_rate")


def top_claimed_compounds(warehouse: Warehouse, top_n: int = 20) -> DataFrame:
    """Return the most claimed compounds of each year, with their counts for the previous year.

    Here and in ``characteristic_compounds``, Spark applies the rank limit in each task before the window shuffle.
    """
    counts = (
        claims(warehouse.dated_mentions)
        .groupBy(expr("year(pub_date) AS pub_year"), "compound_id")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("pub_year").orderBy(desc("count"), "compound_id")
    )
    previous_counts = counts.selectExpr(
        "pub_year + 1 AS pub_year", "compound_id", "count AS previous"
    )
    return (
        counts.withColumn("rank_no", rank)
        .where(f"rank_no <= {top_n}")
        .join(previous_counts, ["pub_year", "compound_id"], "left")
        .selectExpr(
            "pub_year",
            "rank_no",
            "compound_id",
            "count AS patents",
            "nvl(previous, 0) AS previous_patents",
        )
    )


def characteristic_compounds(mentions: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each patent's top claimed compounds by TF-IDF: frequent in that patent and rare across patents."""
    pairs = materialize(
        aggregate_by_patent_and_compound(mentions).select(
            "patent_id", "compound_id", "total_freq", "in_claims"
        )
    )
    total_patents = pairs.selectExpr("count(DISTINCT patent_id)").scalar()
    document_freqs = SizedTable.write(
        pairs.groupBy("compound_id").agg(expr("count(*) AS patents"))
    )
    score_window = Window.partitionBy("patent_id").orderBy(
        F.round("score", 9).desc(), "compound_id"
    )
    return (
        join_many_to_one(pairs.where("in_claims > 0"), document_freqs, "compound_id")
        .withColumn("score", col("total_freq") * ln(total_patents / col("patents")))
        .withColumn("rank_no", row_number().over(score_window))
        .where(f"rank_no <= {top_n}")
        .select("patent_id", "rank_no", "compound_id", "total_freq", "patents", "score")
    )


def earlier_disclosures(warehouse: Warehouse) -> DataFrame:
    """For each claim, count earlier-dated patents mentioning the same structure in any section, and find the first.

    Uses a running sum of daily patent counts per structure to avoid joining claims to every earlier patent.
    """
    structures = (
        ensure_properties(warehouse.compounds, EXACT_INDEX)
        .select("compound_id", "structure_key")
        .dropna()
    )
    keyed_mentions = join_many_to_one(
        warehouse.mentions, SizedTable.measure(structures), "compound_id"
    )
    mentions = warehouse.with_tables(mentions=keyed_mentions).dated_mentions
    daily_keys = ["structure_key", "pub_date"]
    daily_counts = mentions.groupBy(*daily_keys).agg(
        expr("count(DISTINCT patent_id) AS patents"),
        expr("min(patent_num) AS smallest"),
    )
    daily_counts = materialize(
        with_running_sums(
            daily_counts, {"so_far": col("patents")}, ["structure_key"], ["pub_date"]
        )
    )
    first_patents = prepare_lookup(
        daily_counts.groupBy("structure_key").agg(
            expr("min(struct(pub_date, smallest)) AS first")
        )
    )
    return (
        claims(mentions)
        .join(daily_counts.join(first_patents, "structure_key"), daily_keys)
        .selectExpr(
            "compound_id",
            "patent_num",
            "so_far - patents AS earlier_patents",
            "if(earlier_patents > 0, first.smallest, NULL) AS first_patent",
            "if(earlier_patents > 0, first.pub_date, NULL) AS first_pub",
        )
    )


def prepare_watchlist(watchlist: DataFrame) -> SizedTable:
    """Parse and materialize the valid watchlist fragments for substructure search."""
    return SizedTable.write(
        parse_valid_molecules(
            watchlist.select("watch_id", "smiles"), *SUBSTRUCTURE_QUERY
        ).drop("smiles")
    )


def fragment_trends(watchlist: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count the claimed compounds containing each watchlist fragment, and the patents claiming them, per year."""
    fragments, compounds = run_concurrently(
        watchlist.sparkSession,
        lambda: prepare_watchlist(watchlist),
        lambda: ensure_properties(warehouse.compounds, SUBSTRUCTURE_INDEX),
    )
    matches = SizedTable.write(
        find_substructure_matches(fragments, compounds, count_paths(compounds))
    )
    pub_year = expr("year(pub_date) AS pub_year")
    group_keys = ["watch_id", "pub_year"]
    hits = join_many_to_many(
        claims(warehouse.mentions).select("compound_id", "patent_id"),
        matches,
        ["compound_id"],
    )
    hits = hits.join(warehouse.patents.select("patent_id", pub_year), "patent_id")
    counts = hits.groupBy(*group_keys).agg(
        expr("count(DISTINCT patent_id) AS patents"),
        expr("count(DISTINCT compound_id) AS compounds"),
    )
    new_compound_counts = (
        hits.groupBy("watch_id", "compound_id")
        .agg(F.min("pub_year").alias("pub_year"))
        .groupBy(*group_keys)
        .count()
    )
    return (
        counts.join(new_compound_counts, group_keys, "left")
        .join(
            warehouse.patents.groupBy(pub_year).agg(expr("count(*) AS in_year")),
            "pub_year",
        )
        .selectExpr(
            *counts.columns,
            "nvl(count, 0) AS new_compounds",
            "patents / in_year AS share",
        )
    )

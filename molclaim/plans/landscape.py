"""Patent landscape queries: disclosures, rankings, overlaps, families, series and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molclaim.model import claims
from molclaim.operators import analogues, disclosure, overlap
from molclaim.operators.graphs import bipartite_pagerank
from molclaim.operators.molecules import SIMILARITY_INDEX
from molclaim.operators.sketches import estimate_frequency_quantiles
from molclaim.plans.common import read_patents_with_status, stage_feed
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import run_concurrently
from molclaim.sources.tables import read_table
from molclaim.sources.warehouse import read_stored_tables


def _read_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_compounds")


def _read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_mentions")


def first_disclosure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and patents of each compound's first disclosure and first claim."""
    return disclosure.first_disclosures(read_stored_tables(spark, data_dir))


def section_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each compound's mentions by patent section to distinguish inventions from solvents and reagents."""
    return disclosure.section_profiles(_read_mentions(spark, data_dir))


def top_claimed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most claimed compounds per publication year."""
    return disclosure.top_claimed_compounds(read_stored_tables(spark, data_dir))


def key_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patent's three most characteristic claimed compounds."""
    return disclosure.characteristic_compounds(_read_mentions(spark, data_dir))


def prior_art(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each claim, find the earlier patents that disclosed the same structure."""
    return disclosure.earlier_disclosures(read_stored_tables(spark, data_dir))


def watchlist_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly trend in patents that claim compounds containing each watchlist fragment."""
    return disclosure.fragment_trends(
        read_table(spark, data_dir, "watchlist"), read_stored_tables(spark, data_dir)
    )


def approx_freq_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of mention frequency per patent section."""
    return estimate_frequency_quantiles(_read_mentions(spark, data_dir))


def co_claimed_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of compounds claimed together by at least five patents."""
    return overlap.find_co_claimed_pairs(_read_mentions(spark, data_dir))


def patent_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patents that claim nearly the same compounds, such as an application and its grant."""
    return overlap.find_overlapping_patents(_read_mentions(spark, data_dir))


def patent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored patents into families by claim overlap, with the date each family's protection ends."""
    return overlap.build_patent_families(
        _read_mentions(spark, data_dir), read_patents_with_status(spark, data_dir)
    )


def claim_graph_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every compound and patent in the claim graph, to within 0.1%."""
    ranked = bipartite_pagerank(
        claims(_read_mentions(spark, data_dir)).select("compound_id", "patent_id")
    )
    return ranked.selectExpr(
        "if(side = 0, 'compound', 'patent') AS node_kind",
        "node AS node_id",
        "degree",
        "score",
    )


def similar_compound_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of stored compounds with a Tanimoto similarity of at least 0.75."""
    return analogues.analogue_pairs(_read_compounds(spark, data_dir))


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored compounds with a Tanimoto similarity of at least 0.6. A few pairs may be missed."""
    return analogues.probable_analogue_pairs(_read_compounds(spark, data_dir))


def chemical_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored compounds into series of close analogues, with the patents on each series."""
    return analogues.series(
        _read_compounds(spark, data_dir), _read_mentions(spark, data_dir)
    )


def compound_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored compound to a cluster representative that is a close analogue of it."""
    return analogues.clusters(_read_compounds(spark, data_dir))


def unprotected_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compounds with no known claim in force that are close analogues of protected compounds."""
    compounds, patents = run_concurrently(
        spark,
        lambda: analogues.fingerprints(_read_compounds(spark, data_dir)),
        lambda: read_patents_with_status(spark, data_dir),
    )
    in_force_claims = claims(_read_mentions(spark, data_dir)).join(
        patents.where("in_force"), "patent_id", "left_semi"
    )
    return analogues.near_protected(
        compounds, materialize(in_force_claims.select("compound_id").distinct())
    )


def approx_nearest_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each new feed compound's novelty by its approximate nearest neighbour among the stored compounds."""
    stored = _read_compounds(spark, data_dir)

    def stage_new_compounds() -> DataFrame:
        staged = stage_feed(spark, data_dir, SIMILARITY_INDEX)
        return materialize(staged.compounds.join(stored, "compound_id", "left_anti"))

    return analogues.probably_nearest(
        *run_concurrently(
            spark, stage_new_compounds, lambda: analogues.fingerprints(stored)
        )
    )

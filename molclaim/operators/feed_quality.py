"""Data quality reports for the feed: per-file load statistics, conflicting records and coverage gaps."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from molclaim.model import CLAIMS_FIELD
from molclaim.operators.feed import HOME_OFFICE, classify_line
from molclaim.operators.molecules import compute_properties
from molclaim.operators.skew import prepare_lookup
from molclaim.operators.staging import MENTION_KEY, StagedFeed, keep_first_per_file
from molclaim.runtime.scratch import materialize


def compute_file_load_stats(raw_lines: DataFrame, staged: StagedFeed) -> DataFrame:
    """Count read, skipped and duplicate lines, and rejected and staged records, for each file independently."""

    def aggregate_by_file(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.groupBy("file_name").agg(
            *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
        )

    partial_stats = [
        aggregate_by_file(
            raw_lines.select("file_name", classify_line(raw_lines).alias("outcome")),
            lines="count(*)",
            foreign_lines="count_if(outcome = 'foreign')",
            clean_lines="count_if(outcome = 'clean')",
        ),
        aggregate_by_file(staged.first_smiles, compounds="count(*)"),
        aggregate_by_file(
            staged.rejected.rows,
            invalid_compounds="count_if(reason != 'all_salt')",
            salt_compounds="count_if(reason = 'all_salt')",
        ),
        aggregate_by_file(
            staged.file_mentions,
            staged_mentions="count_if(accepted)",
            dropped_mentions="count_if(NOT accepted)",
            staged_freq="sum(if(accepted, freq, 0))",
        ),
        aggregate_by_file(
            staged.file_patents,
            staged_patents="count_if(accepted)",
            orphan_patents="count_if(NOT accepted)",
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_stats
    )
    return aggregate_by_file(
        combined, **{name: f"nvl(sum({name}), 0)" for name in combined.columns[1:]}
    ).selectExpr(
        "file_name",
        "lines",
        "lines - foreign_lines - clean_lines AS quarantined_lines",
        "foreign_lines",
        "clean_lines",
        "clean_lines - staged_mentions - dropped_mentions AS repeated_lines",
        "invalid_compounds",
        "salt_compounds",
        "compounds - invalid_compounds - salt_compounds AS staged_compounds",
        "staged_mentions",
        "dropped_mentions",
        "staged_patents",
        "orphan_patents",
        "staged_freq",
    )


def find_conflicting_compounds(lines: DataFrame) -> DataFrame:
    """Find compound ids in clean lines that map to multiple structures, or to both valid and invalid SMILES.

    Only ids with multiple distinct SMILES can conflict, so only their molecules are parsed.
    """
    counts_by_file = materialize(
        lines.groupBy("compound_id", "smiles", "file_name").count()
    )
    candidates = prepare_lookup(
        counts_by_file.groupBy("compound_id")
        .agg(
            F.expr("count(DISTINCT smiles) AS spellings"),
            F.expr("sum(count) AS lines"),
            F.expr("count(DISTINCT file_name) AS files"),
        )
        .where("spellings > 1")
    )
    smiles_variants = (
        counts_by_file.select("compound_id", "smiles")
        .join(candidates, "compound_id")
        .distinct()
    )
    return (
        compute_properties(smiles_variants, "structure_key")
        .groupBy(*candidates.columns)
        .agg(
            F.expr("count(error) AS invalid_spellings"),
            F.expr("count(DISTINCT structure_key) AS structures"),
        )
        .where("structures > 1 OR structures > 0 AND invalid_spellings > 0")
        .select(
            "compound_id",
            "spellings",
            "invalid_spellings",
            "structures",
            "lines",
            "files",
        )
    )


def build_frequency_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each mention's frequency, with the files that set and superseded each version.

    Window partitions are small: after deduplication a mention has at most one row per file.
    """
    mention_window = Window.partitionBy(*MENTION_KEY).orderBy("file_seq")
    changes = (
        keep_first_per_file(lines, MENTION_KEY, "freq")
        .withColumn("freq_before", lag("freq").over(mention_window))
        .where("freq IS DISTINCT FROM freq_before")
    )
    return changes.select(
        *MENTION_KEY,
        row_number().over(mention_window).alias("version_no"),
        "freq",
        col("file_name").alias("from_file"),
        lead("file_name").over(mention_window).alias("until_file"),
    )


def coverage_by_office(lines: DataFrame, home_office: str = HOME_OFFICE) -> DataFrame:
    """Count patents, compounds and claimed compounds never claimed at the home office, per office and year."""
    group_keys = ["office", "pub_year"]
    lines = lines.selectExpr(
        "*", "left(patent_num, 2) AS office", "year(pub_date) AS pub_year"
    )
    is_claimed = F.expr(f"any(field_code = {CLAIMS_FIELD}) AS is_claimed")
    compounds = materialize(lines.groupBy(*group_keys, "compound_id").agg(is_claimed))
    home_claims = compounds.where(
        col("is_claimed") & (col("office") == home_office)
    ).selectExpr("compound_id", "1 AS at_home")
    compound_counts = (
        compounds.join(home_claims.distinct(), "compound_id", "left")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS compounds"),
            F.expr("count_if(is_claimed) AS claimed"),
            F.expr("count_if(is_claimed AND at_home IS NULL) AS claimed_not_us"),
        )
    )
    return (
        lines.groupBy(*group_keys)
        .agg(F.expr("count(DISTINCT patent_num) AS patents"))
        .join(compound_counts, group_keys)
    )

"""Queries that train a model, publish it with its evaluation metrics, and return its predictions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from molclaim.jobs.learning import (
    train_claims_model,
    train_expiry_model,
    train_in_force_model,
    cluster_chemical_space,
)
from molclaim.plans.common import resolve_output_folder
from molclaim.sources.tables import read_table
from molclaim.sources.warehouse import read_stored_tables


def claim_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    held_out_from: date = date(2017, 1, 1),
) -> DataFrame:
    """Predict the probability that each compound in a recent, held-out patent is claimed, to flag missed claims."""
    snapshot = train_claims_model(
        read_stored_tables(spark, data_dir),
        held_out_from,
        resolve_output_folder(spark, out_dir),
    )
    holdout = snapshot.table("predictions").where("held_out")
    return holdout.selectExpr(
        "compound_id", "patent_id", "label > 0 AS claimed", "prediction AS score"
    )


def expiry_estimator(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate every stored patent's expiry date, as a fallback for patents whose page has none."""
    fetches = read_table(spark, data_dir, "page_fetches")
    snapshot = train_expiry_model(
        read_stored_tables(spark, data_dir),
        fetches,
        resolve_output_folder(spark, out_dir),
    )
    expiry_expr = "date_add(date(pub_date), int(rint(prediction))) AS estimated_expiry"
    return snapshot.table("predictions").selectExpr(
        "patent_num", "held_out", "expiry_date", expiry_expr
    )


def in_force_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each stored patent is in force, to prioritize fetching missing pages."""
    fetches = read_table(spark, data_dir, "page_fetches")
    snapshot = train_in_force_model(
        read_stored_tables(spark, data_dir),
        fetches,
        resolve_output_folder(spark, out_dir),
    )
    return snapshot.table("predictions").selectExpr(
        "patent_num", "held_out", "in_force", "prediction AS score"
    )


def chemical_space_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the stored compounds into 20 regions of chemical space."""
    compounds = read_table(spark, data_dir, "stored_compounds")
    return cluster_chemical_space(
        compounds, resolve_output_folder(spark, out_dir)
    ).table("members")

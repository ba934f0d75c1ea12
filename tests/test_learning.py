"""Tests that model training is reproducible and does not leak test labels."""

from datetime import date

from pyspark.sql.functions import col

from molclaim.jobs.learning import (
    area_under_roc,
    train_claims_model,
    train_expiry_model,
)
from molclaim.model import claims
from molclaim.sources.tables import read_table
from molclaim.sources.warehouse import read_stored_tables
from tests.support import table_to_rows


def test_post_cutoff_claims_do_not_affect_predictions(spark, data_root, tmp_path):
    full_tables = read_stored_tables(spark, f"{data_root}/sf0.001")
    cutoff = date(2017, 1, 1)
    held_out_df = (
        claims(full_tables.dated_mentions)
        .where(col("pub_date") >= cutoff)
        .select(*full_tables.mentions.columns)
    )
    filtered_tables = full_tables.with_tables(
        mentions=full_tables.mentions.exceptAll(held_out_df).repartition(3)
    )
    snapshots = [
        train_claims_model(tables, cutoff, str(tmp_path))
        for tables in (full_tables, filtered_tables)
    ]
    full_predictions, filtered_predictions = (
        table_to_rows(
            snapshot.table("predictions"), "compound_id", "patent_id", "prediction"
        )
        for snapshot in snapshots
    )
    assert not held_out_df.isEmpty()
    assert sorted(full_predictions) == sorted(filtered_predictions)
    assert 0.5 < snapshots[0].table("quality").first().model <= 1


def test_held_out_pages_do_not_affect_predictions(spark, data_root, tmp_path):
    tables = read_stored_tables(spark, f"{data_root}/sf0.01")
    fetches_df = read_table(spark, f"{data_root}/sf0.01", "page_fetches")
    training_df = fetches_df.where("crc32(encode(patent_num, 'UTF-8')) % 5 != 0")
    snapshots = [
        train_expiry_model(tables, pages_df, str(tmp_path))
        for pages_df in (fetches_df, training_df)
    ]
    full_predictions, filtered_predictions = (
        dict(table_to_rows(snapshot.table("predictions"), "patent_id", "prediction"))
        for snapshot in snapshots
    )
    assert full_predictions == filtered_predictions
    metrics = snapshots[0].table("quality").first()
    assert metrics.model < metrics.baseline


def test_roc_auc_distinguishes_close_scores(cramped):
    predictions_df = cramped.range(200).selectExpr(
        "double(id >= 150) AS label", "0.5 + id * 1e-9 AS model"
    )
    assert area_under_roc(predictions_df, ["model"]).first().model == 1

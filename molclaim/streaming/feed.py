"""Streaming jobs over the feed. Late lines are never dropped, because files can arrive months out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from molclaim.jobs.load import load_arrivals
from molclaim.model import CLAIMS_FIELD, claims
from molclaim.operators.feed import clean_lines
from molclaim.operators.molecules import (
    COMMON_SALTS,
    SUBSTRUCTURE_INDEX,
    Salts,
    compute_properties,
)
from molclaim.operators.skew import join_many_to_many, prefilter_by_keys, semi_join
from molclaim.operators.staging import LINE_PRECEDENCE, MENTION_KEY
from molclaim.operators.substructure import count_paths, find_substructure_matches
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import run_concurrently
from molclaim.runtime.sized import SizedTable
from molclaim.sources.feed_files import stream_feed, with_file_seq
from molclaim.sources.snapshots import SnapshotDraft
from molclaim.streaming.batches import (
    publish_batches,
    publish_updates,
    start_foreach_batch,
)

LATE_AFTER_DAYS = 120


def load_landing_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    checkpoint_dir: str,
    salts: Salts = COMMON_SALTS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Merge gzip feed files into a warehouse as they land, publishing a snapshot after each batch.

    The warehouse tracks loaded files, so replayed batches and duplicate deliveries have no effect.
    A batch includes all pending files unless ``files_per_batch`` is set. A multipart file is loaded in the batch
    containing its last part. The stream only detects new file names; use ``load_feed`` to pick up corrections.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_arrivals(batch_df, landing_dir, warehouse_dir, salts)

    return start_foreach_batch(
        stream_feed(spark, landing_dir, files_per_batch),
        checkpoint_dir,
        load_batch,
        every,
    )


def watch_claims(
    lines: DataFrame,
    fragments: SizedTable,
    out_dir: str,
    salts: Salts = COMMON_SALTS,
    every: str | None = None,
) -> StreamingQuery:
    """Alert on claimed compounds that, once desalted, contain any of the ``fragments`` from ``prepare_watchlist``.

    Each (watch, patent) pair is appended to ``alerts`` once, in the batch where it first matches. Every
    batch's matching rows are appended to ``hits``, which ``summarize_hits`` aggregates.
    """
    alert_keys = ["watch_id", "patent_num"]

    def write_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        batch_claims = materialize(batch_df)
        # Each line is matched on its own SMILES string, so use that string as the compound ID.
        parents = compute_properties(
            batch_claims.select("smiles").distinct(),
            "plain_smiles",
            *SUBSTRUCTURE_INDEX,
            salts=salts,
        )
        parents = materialize(
            parents.withColumnsRenamed(
                {"smiles": "compound_id", "plain_smiles": "smiles"}
            )
        )
        matches = SizedTable.write(
            find_substructure_matches(fragments, parents, count_paths(parents))
        )
        matched_claims = join_many_to_many(
            batch_claims, matches.select("watch_id", smiles="compound_id"), ["smiles"]
        )
        hits = SizedTable.write(matched_claims.drop("smiles").distinct())
        alerts = summarize_hits(hits.rows)
        if "alerts" in draft:
            alerts = alerts.join(
                prefilter_by_keys(draft.table("alerts"), hits.select(*alert_keys)),
                alert_keys,
                "left_anti",
            )
        run_concurrently(
            batch_df.sparkSession,
            lambda: draft.add("hits", hits.rows),
            lambda: draft.add("alerts", alerts),
        )

    claim_lines = claims(clean_lines(lines)).select(
        "smiles", "compound_id", "patent_num", "landed_at", "pub_date"
    )
    return publish_batches(claim_lines, out_dir, write_batch, every)


def summarize_hits(hits: DataFrame) -> DataFrame:
    """Return the distinct compound count, earliest arrival and earliest publication date per watch and patent."""
    return hits.groupBy("watch_id", "patent_num").agg(
        expr("count(DISTINCT compound_id) AS compounds"),
        expr("min(landed_at) AS first_landed"),
        expr("min(pub_date) AS first_pub"),
    )


def keep_compound_totals(
    lines: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-compound ``totals``, with corrected frequencies replacing earlier values.

    ``mentions`` stores the highest-precedence line for each mention. Each batch applies only its deltas
    to the totals, which avoids re-aggregating millions of mentions for common compounds such as solvents.
    """
    line_cols = [*MENTION_KEY, "freq", "file_name", "line_no"]
    join_keys = ["compound_id", "patent_num"]

    def write_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        incoming = SizedTable.write(batch_df)
        candidates = incoming.rows.selectExpr("*", "int(NULL) AS old_freq")
        if "mentions" in draft:
            existing_mentions = semi_join(
                draft.table("mentions"), incoming.select(*join_keys)
            )
            candidates = candidates.unionByName(
                materialize(existing_mentions.selectExpr("*", "freq AS old_freq"))
            )
        latest_line = expr(
            f"max_by(struct(freq, file_name, line_no), {LINE_PRECEDENCE}) AS winner"
        )
        latest_mentions = (
            with_file_seq(candidates)
            .groupBy(*MENTION_KEY)
            .agg(latest_line, F.max("old_freq").alias("old_freq"))
        )
        latest_mentions = materialize(
            latest_mentions.select(*MENTION_KEY, "winner.*", "old_freq")
        )
        totals = _compute_total_deltas(latest_mentions)
        if "totals" in draft:
            totals = totals.unionByName(
                semi_join(draft.table("totals"), incoming.select("compound_id"))
            )
        totals = totals.groupBy("compound_id").agg(
            *(F.sum(name).alias(name) for name in totals.columns[1:])
        )
        run_concurrently(
            latest_mentions.sparkSession,
            lambda: draft.add(
                "mentions", latest_mentions.select(*line_cols), keys=MENTION_KEY
            ),
            lambda: draft.add("totals", totals, keys=["compound_id"]),
        )

    return publish_batches(
        clean_lines(lines).select(*line_cols), out_dir, write_batch, every
    )


def _compute_total_deltas(latest_mentions: DataFrame) -> DataFrame:
    """Compute each patent's delta to a compound's totals.

    The input must include all mentions of each (compound, patent) pair, with a null ``old_freq`` for new mentions.
    """
    per_patent = latest_mentions.groupBy("compound_id", "patent_num").agg(
        expr("count_if(old_freq IS NULL) AS mentions"),
        expr("bigint(every(old_freq IS NULL)) AS patents"),
        expr(
            f"count_if(old_freq IS NULL AND field_code = {CLAIMS_FIELD}) AS claiming_patents"
        ),
        expr("sum(freq - nvl(old_freq, 0)) AS total_freq"),
    )
    return per_patent.drop("patent_num")


def track_publications(
    lines: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``publications`` with the line count and earliest arrival per patent and publication date."""
    keys = ["patent_num", "pub_date"]
    publications = (
        clean_lines(lines)
        .groupBy(*keys)
        .agg(expr("count(*) AS lines"), expr("min(landed_at) AS first_landed"))
    )
    return publish_updates(publications, out_dir, "publications", keys, every)


def lag_by_month(
    publications: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag between publication and feed arrival for each publication month."""
    lag_expr = "datediff(date(first_landed), date(pub_date))"
    return publications.groupBy(
        expr("trunc(date(pub_date), 'month') AS month_start")
    ).agg(
        expr("sum(lines) AS lines"),
        expr("count(*) AS publications"),
        expr(f"count_if({lag_expr} > {late_after_days}) AS late_publications"),
        expr(f"max({lag_expr}) AS max_lag_days"),
    )

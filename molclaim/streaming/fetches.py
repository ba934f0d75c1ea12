"""Streaming jobs over the page fetch log. Rows may be duplicated or weeks late, so no watermark is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from molclaim.operators.pages import (
    IS_SUCCESSFUL_FETCH,
    get_latest_fetches,
    extract_patent_statuses,
)
from molclaim.operators.skew import semi_join
from molclaim.runtime.session import run_concurrently
from molclaim.runtime.sized import SizedTable
from molclaim.sources.snapshots import SnapshotDraft
from molclaim.streaming.batches import publish_batches, publish_updates


def keep_patent_status(
    fetches: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``status`` from each patent's latest successful fetch and route failures to ``failed_fetches``."""

    def write_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        def upsert_status() -> None:
            incoming = SizedTable.write(extract_patent_statuses(batch_df))
            statuses = incoming.rows
            if "status" in draft:
                existing_statuses = semi_join(
                    draft.table("status"), incoming.select("patent_num")
                )
                statuses = get_latest_fetches(statuses.unionByName(existing_statuses))
            draft.add("status", statuses, keys=["patent_num"])

        failed_fetches = (
            batch_df.where(f"NOT {IS_SUCCESSFUL_FETCH}").drop("html").distinct()
        )
        run_concurrently(
            batch_df.sparkSession,
            upsert_status,
            lambda: draft.add("failed_fetches", failed_fetches, keys=["fetch_id"]),
        )

    return publish_batches(fetches, out_dir, write_batch, every)


def watch_fetch_health(
    fetches: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hours`` with hourly counts of distinct fetches: total, successful, throttled and unanswered."""
    hour_expr = "timestampadd(HOUR, hour(fetched_at), cast(date(fetched_at) AS timestamp_ntz)) AS hour_start"
    hourly_metrics = (
        fetches.selectExpr(
            "fetch_id", hour_expr, "http_status", f"{IS_SUCCESSFUL_FETCH} AS is_good"
        )
        .dropDuplicates(["fetch_id"])
        .groupBy("hour_start")
        .agg(
            expr("count(*) AS fetches"),
            expr("count_if(is_good) AS good"),
            expr("count_if(http_status = 429) AS throttled"),
            expr("count_if(http_status IS NULL) AS unanswered"),
            expr("count_if(NOT is_good) / count(*) AS failure_rate"),
        )
    )
    return publish_updates(hourly_metrics, out_dir, "hours", ["hour_start"], every)

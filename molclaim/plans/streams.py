"""Queries that backfill a streaming job from an archived table and return the job's published output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from molclaim.operators.disclosure import prepare_watchlist
from molclaim.operators.pages import extract_patent_statuses
from molclaim.operators.search import with_search_index
from molclaim.plans.common import (
    LOADED_COLUMNS,
    get_loaded_mentions,
    resolve_output_folder,
    read_salts,
)
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import run_concurrently
from molclaim.sources.snapshots import Snapshot, open_snapshot
from molclaim.sources.tables import read_table
from molclaim.sources.warehouse import read_stored_tables, warehouse_from_snapshot
from molclaim.streaming import feed, fetches
from molclaim.streaming.backfill import backfill_feed_files, backfill_table
from molclaim.streaming.batches import stream_table
from molclaim.streaming.requests import process_search_requests

_ARRIVAL_COLUMNS = {
    "mention_feed": "landed_at",
    "page_fetches": "fetched_at",
    "search_requests": "submitted_at",
}


def _backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str | None,
    job: Callable[[DataFrame, str], StreamingQuery],
) -> Snapshot:
    """Replay an archived table through ``job``, which takes the input stream and the output folder."""
    out_dir = resolve_output_folder(spark, out_dir)
    if open_snapshot(spark, out_dir).version:
        raise ValueError(f"a backfill needs an unused folder, but {out_dir} has tables")
    archived_df = read_table(spark, data_dir, table)
    backfill_table(
        archived_df,
        _ARRIVAL_COLUMNS[table],
        lambda landing_dir: job(stream_table(spark, landing_dir, table), out_dir),
    )
    return open_snapshot(spark, out_dir)


def incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed files into a warehouse in arrival order and return its mentions with their source files."""
    warehouse_dir = resolve_output_folder(spark, out_dir)
    salts = read_salts(spark, data_dir)

    def start_query(landing_dir: str) -> StreamingQuery:
        return feed.load_landing_files(
            spark, landing_dir, warehouse_dir, f"{landing_dir}/_progress", salts
        )

    backfill_feed_files(read_table(spark, data_dir, "mention_feed"), start_query)
    return get_loaded_mentions(
        warehouse_from_snapshot(open_snapshot(spark, warehouse_dir))
    ).select(*LOADED_COLUMNS, "source_file")


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each watchlist fragment to the US patents that claim a compound containing it."""
    fragments = prepare_watchlist(read_table(spark, data_dir, "watchlist"))
    salts = read_salts(spark, data_dir)

    def start_query(lines: DataFrame, snapshot_dir: str) -> StreamingQuery:
        return feed.watch_claims(lines, fragments, snapshot_dir, salts)

    return feed.summarize_hits(
        _backfill(spark, data_dir, "mention_feed", out_dir, start_query).table("hits")
    )


def stream_compound_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return running totals per compound, with corrections replacing earlier frequencies."""
    return _backfill(
        spark, data_dir, "mention_feed", out_dir, feed.keep_compound_totals
    ).table("totals")


def stream_publication_lag(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the lag between publication and arrival in the feed for US patents, by month."""
    snapshot = _backfill(
        spark, data_dir, "mention_feed", out_dir, feed.track_publications
    )
    return feed.lag_by_month(snapshot.table("publications"))


def stream_patent_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each patent's legal status and expiry from its latest valid page."""
    snapshot = _backfill(
        spark, data_dir, "page_fetches", out_dir, fetches.keep_patent_status
    )
    return snapshot.table("status").drop("expiry_date", "in_force")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return hourly throttling and outage metrics for the page fetcher."""
    return _backfill(
        spark, data_dir, "page_fetches", out_dir, fetches.watch_fetch_health
    ).table("hours")


def stream_request_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one result per search request: an error, or its compounds, patents and latest expiry."""
    stored_tables = read_stored_tables(spark, data_dir)
    compounds, statuses = run_concurrently(
        spark,
        lambda: with_search_index(stored_tables.compounds),
        lambda: materialize(
            extract_patent_statuses(read_table(spark, data_dir, "page_fetches"))
        ),
    )

    def start_query(requests: DataFrame, snapshot_dir: str) -> StreamingQuery:
        return process_search_requests(
            requests,
            stored_tables.with_tables(compounds=compounds),
            statuses,
            snapshot_dir,
        )

    return _backfill(spark, data_dir, "search_requests", out_dir, start_query).table(
        "answers"
    )

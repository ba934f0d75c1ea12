"""Tests for streaming recovery from failures just before or after a snapshot is published. All data is synthetic."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from molclaim.operators.disclosure import prepare_watchlist
from molclaim.operators.pages import extract_patent_statuses
from molclaim.plans.catalog import all_queries
from molclaim.sources.snapshots import SnapshotDraft, open_snapshot
from molclaim.sources.warehouse import read_stored_tables
from molclaim.streaming.batches import stream_table
from molclaim.streaming.feed import (
    keep_compound_totals,
    track_publications,
    watch_claims,
)
from molclaim.streaming.fetches import keep_patent_status, watch_fetch_health
from molclaim.streaming.requests import process_search_requests
from tests.odd_tables import write_tables
from tests.support import (
    create_arrow_table,
    build_event_html,
    create_dataframe,
    page,
    table_to_rows,
)

NOON = datetime(2024, 1, 1, 12)


def make_feed_row(file_name, compound_id, smiles, freq):
    return (
        file_name,
        compound_id,
        NOON,
        f"SCHEMBL{compound_id}",
        smiles,
        "KEY",
        "1",
        "US-1-B2",
        "2020-01-01",
        "2",
        str(freq),
    )


def run_with_restart(
    spark,
    base_dir,
    table_name,
    start_query,
    first_rows,
    second_rows,
    *,
    after_publishing,
):
    """Stream two batches, fail the query just before or after it publishes the second, and restart it."""
    landing_dir = base_dir / "landing"
    out_dir = str(base_dir / "out")
    original_publish = SnapshotDraft.publish
    landing_dir.mkdir()

    def process_available_batches():
        start_query(
            stream_table(spark, str(landing_dir), table_name), out_dir
        ).awaitTermination()

    def fail_on_publish(draft, **metadata):
        if after_publishing:
            original_publish(draft, **metadata)
        raise InterruptedError

    pq.write_table(
        create_arrow_table(first_rows, table_name), landing_dir / "1.parquet"
    )
    process_available_batches()
    pq.write_table(
        create_arrow_table(second_rows, table_name), landing_dir / "2.parquet"
    )
    with patch.object(SnapshotDraft, "publish", fail_on_publish), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        process_available_batches()
    process_available_batches()
    return open_snapshot(spark, out_dir)


@pytest.mark.parametrize("after_publishing", [False, True])
def test_correction_is_counted_once_after_restart(spark, tmp_path, after_publishing):
    batches = [make_feed_row("map_2", 1, "C", 9)], [
        make_feed_row("map_10", 1, "C", 4),
        make_feed_row("map_1", 1, "C", 100),
    ]
    snapshot = run_with_restart(
        spark,
        tmp_path,
        "mention_feed",
        keep_compound_totals,
        *batches,
        after_publishing=after_publishing,
    )
    assert table_to_rows(snapshot.table("totals")) == [(1, 1, 1, 1, 4)]


@pytest.mark.parametrize("after_publishing", [False, True])
def test_duplicate_fetch_is_counted_once_after_restart(
    spark, tmp_path, after_publishing
):
    successful_fetch = (1, "US1", "url", NOON, 200, "<p>")
    throttled_fetch = (2, "US1", "url", NOON, 429, None)
    batches = [successful_fetch], [successful_fetch, throttled_fetch]
    snapshot = run_with_restart(
        spark,
        tmp_path,
        "page_fetches",
        watch_fetch_health,
        *batches,
        after_publishing=after_publishing,
    )
    assert table_to_rows(snapshot.table("hours")) == [(NOON, 2, 1, 1, 0, 0.5)]
    assert "RocksDB" in (tmp_path / "out" / "progress" / "offsets" / "0").read_text()


def test_late_arriving_page_does_not_overwrite_newer_status(spark, tmp_path):
    def make_fetch_row(fetch_id, patent_num, hour, status):
        return (
            fetch_id,
            patent_num,
            "url",
            NOON.replace(hour=hour),
            200,
            page(patent_num, build_event_html("legal-status", status, "Status")),
        )

    batches = [make_fetch_row(1, "US1", 12, "Expired")], [
        make_fetch_row(2, "US1", 9, "Active"),
        make_fetch_row(3, "US2", 9, "Pending"),
    ]
    snapshot = run_with_restart(
        spark,
        tmp_path,
        "page_fetches",
        keep_patent_status,
        *batches,
        after_publishing=False,
    )
    assert dict(table_to_rows(snapshot.table("status"), "patent_num", "status")) == {
        "US1": "Expired",
        "US2": "Pending",
    }


def test_publication_lines_are_counted_once_after_restart(spark, tmp_path):
    batches = [make_feed_row("map_1", 1, "C", 1)], [make_feed_row("map_2", 2, "C", 1)]
    snapshot = run_with_restart(
        spark,
        tmp_path,
        "mention_feed",
        track_publications,
        *batches,
        after_publishing=False,
    )
    assert table_to_rows(snapshot.table("publications"), "patent_num", "lines") == [
        ("US1B2", 2)
    ]


def test_request_in_failed_batch_is_processed_after_restart(spark, tmp_path):
    stored_tables = {
        "stored_compounds": [(1, "CCO")],
        "stored_patents": [(1, "US1", NOON)],
        "stored_mentions": [(1, 1, 2, 1)],
    }
    warehouse = read_stored_tables(spark, write_tables(tmp_path, **stored_tables))

    def start_query(requests_df, out_dir):
        return process_search_requests(
            requests_df,
            warehouse,
            extract_patent_statuses(create_dataframe(spark, [], "page_fetches")),
            out_dir,
        )

    batches = [(1, NOON, "CC")], [(1, NOON, "CC"), (2, NOON, "OCC")]
    snapshot = run_with_restart(
        spark,
        tmp_path,
        "search_requests",
        start_query,
        *batches,
        after_publishing=False,
    )
    assert sorted(
        table_to_rows(snapshot.table("answers"), "request_id", "patents")
    ) == [(1, 0), (2, 1)]


@pytest.mark.parametrize(
    "name", ["incremental_load", "stream_compound_totals", "stream_fetch_health"]
)
def test_empty_input_returns_empty_table(spark, tmp_path, name):
    assert all_queries()[name](spark, write_tables(tmp_path)).isEmpty()


def test_alert_is_emitted_once_after_restart(spark, tmp_path):
    fragments = prepare_watchlist(
        create_dataframe(
            spark, [(1, "amine", "CN"), (2, "chloride", "Cl")], "watchlist"
        )
    )

    def start_query(feed_df, out_dir):
        return watch_claims(feed_df, fragments, out_dir)

    batches = [make_feed_row("map_1", 1, "CCN.Cl", 1)], [
        make_feed_row("map_2", 2, "CCCN", 1)
    ]
    snapshot = run_with_restart(
        spark, tmp_path, "mention_feed", start_query, *batches, after_publishing=True
    )
    assert table_to_rows(snapshot.table("alerts"), "watch_id", "patent_num") == [
        (1, "US1B2")
    ]
    assert sorted(table_to_rows(snapshot.table("hits"), "compound_id")) == [(1,), (2,)]

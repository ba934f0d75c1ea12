"""Run a table of search requests and publish the expiry report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from molclaim.model import Warehouse
from molclaim.operators.reports import build_expiry_report, hit_patents
from molclaim.operators.requests import (
    MODES,
    PreparedRequests,
    prepare_requests,
    get_required_properties,
)
from molclaim.operators.search import search, with_search_index
from molclaim.runtime.session import run_concurrently
from molclaim.sources.json_reports import write_json_lines
from molclaim.sources.snapshots import Snapshot, open_snapshot

REPORTED_PROPERTIES = ("canonical_smiles", *get_required_properties())


def prepare_search(
    requests: DataFrame,
    warehouse: Warehouse,
    modes: Sequence[str] = MODES,
    *,
    for_report: bool = False,
) -> tuple[PreparedRequests, Warehouse]:
    """Validate the requests and concurrently index the compounds for the given modes, unless already indexed."""
    prepared, compounds = run_concurrently(
        requests.sparkSession,
        lambda: prepare_requests(
            requests,
            REPORTED_PROPERTIES if for_report else get_required_properties(modes),
        ),
        lambda: with_search_index(warehouse.compounds, modes),
    )
    return prepared, warehouse.with_tables(compounds=compounds)


def report_on_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    fetches: DataFrame,
    out_dir: str,
    *,
    with_json: bool = False,
) -> Snapshot:
    """Run a table of search requests and publish ``report``, ``rejected_requests`` and, optionally, JSON Lines."""
    spark = requests.sparkSession
    prepared, warehouse = prepare_search(requests, warehouse, for_report=True)
    draft = open_snapshot(spark, out_dir).draft(empty=True)
    run_concurrently(
        spark,
        lambda: draft.add(
            "report",
            build_expiry_report(
                hit_patents(search(prepared, warehouse), fetches), prepared
            ),
        ),
        lambda: draft.add("rejected_requests", prepared.rejected),
    )
    if with_json:
        write_json_lines(draft.table("report"), draft)
    return draft.publish()


def export_json(report: DataFrame, out_dir: str) -> Snapshot:
    """Publish a flat report as nested JSON Lines, replacing any previous export.

    An empty report writes no JSON and only unpublishes the previous export, if there is one.
    """
    snapshot = open_snapshot(report.sparkSession, out_dir)
    draft = snapshot.draft(empty=True)
    return (
        draft.publish()
        if write_json_lines(report, draft) or snapshot.version
        else snapshot
    )

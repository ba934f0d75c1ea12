"""End-to-end pipeline: load raw feed files into the warehouse, run the search and publish the expiry report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from molclaim.jobs.load import load_feed
from molclaim.jobs.search import report_on_requests
from molclaim.operators.molecules import COMMON_SALTS, Salts
from molclaim.sources.snapshots import Snapshot
from molclaim.sources.warehouse import warehouse_from_snapshot


def run_workflow(
    feed_dir: str,
    requests: DataFrame,
    fetches: DataFrame,
    work_dir: str,
    salts: Salts = COMMON_SALTS,
) -> Snapshot:
    """Load the feed into ``<work_dir>/warehouse`` and publish the report to ``<work_dir>/report``.

    The warehouse tracks ingested files, so rerunning after an interruption does not reload them.
    """
    warehouse = warehouse_from_snapshot(
        load_feed(requests.sparkSession, feed_dir, f"{work_dir}/warehouse", salts)
    )
    return report_on_requests(
        requests, warehouse, fetches, f"{work_dir}/report", with_json=True
    )

"""Process search requests as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from molclaim.jobs.search import REPORTED_PROPERTIES
from molclaim.model import Warehouse
from molclaim.operators.reports import build_expiry_report, aggregate_by_status
from molclaim.operators.requests import PreparedRequests, prepare_requests
from molclaim.operators.search import CompoundIndex, join_claims, with_search_index
from molclaim.operators.substructure import count_paths
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import run_concurrently
from molclaim.sources.snapshots import SnapshotDraft
from molclaim.streaming.batches import publish_batches


def process_search_requests(
    requests: DataFrame,
    warehouse: Warehouse,
    statuses: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests by ID and run each against a warehouse and a materialized status table.

    Appends to ``report``, ``rejected_requests`` and ``answers``. The ``answers`` table has one row per request.
    """
    spark = requests.sparkSession
    compounds = with_search_index(warehouse.compounds)
    index = CompoundIndex(
        compounds, warehouse.path_counts or materialize(count_paths(compounds))
    )

    def write_batch(batch_df: DataFrame, draft: SnapshotDraft) -> None:
        # Use the outer session: the search relies on AQE, which is disabled in a stateful stream's session.
        prepared = prepare_requests(materialize(batch_df, spark), REPORTED_PROPERTIES)
        hits = join_claims(index.matches(prepared), warehouse)
        hits = materialize(hits.select("request_id", "compound_id", "patent_num"))
        patents = (
            hits.drop("compound_id").distinct().join(statuses, "patent_num", "left")
        )
        run_concurrently(
            spark,
            lambda: draft.add("report", build_expiry_report(patents, prepared)),
            lambda: draft.add("rejected_requests", prepared.rejected),
            lambda: draft.add("answers", _answers(prepared, hits, patents)),
        )

    return publish_batches(
        requests.dropDuplicates(["request_id"]), out_dir, write_batch, every
    )


def _answers(
    requests: PreparedRequests, hits: DataFrame, patents: DataFrame
) -> DataFrame:
    compound_counts = hits.groupBy("request_id").agg(
        expr("count(DISTINCT compound_id) AS compounds")
    )
    totals = compound_counts.join(aggregate_by_status(patents), "request_id")
    count_exprs = (
        f"nvl2(error, NULL, nvl({name}, 0)) AS {name}"
        for name in ("compounds", "patents", "in_force_patents")
    )
    requests_with_totals = requests.rows.select("request_id", "error").join(
        totals, "request_id", "left"
    )
    return requests_with_totals.selectExpr(
        "request_id", "error", *count_exprs, "covered_until AS last_expiry"
    )

"""Build user-facing outputs from search hits: expiry reports, clearance verdicts and fetch worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from molclaim.functions.links import DEFAULT_SITE, page_url
from molclaim.model import Warehouse
from molclaim.operators.ordering import with_row_number
from molclaim.operators.pages import (
    IS_SUCCESSFUL_FETCH,
    good_fetches,
    build_status_lookup,
)
from molclaim.operators.requests import PreparedRequests
from molclaim.operators.search import search
from molclaim.operators.skew import prepare_lookup
from molclaim.runtime.sized import SizedTable

REPORT_VALUE_COLUMNS = ("expiry", "status", "status_detail")
PAGES_PER_BATCH = 50
UNKNOWN_OWNER = "(unknown)"


def hit_patents(hits: DataFrame, fetches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per request and patent in ``hits``, with the status and ``extra_columns`` of its page, if any."""
    patents = SizedTable.write(hits.select("request_id", "patent_num").distinct())
    return patents.rows.join(
        build_status_lookup(patents, fetches, *extra_columns), "patent_num", "left"
    )


def build_expiry_report(patents: DataFrame, requests: PreparedRequests) -> DataFrame:
    """Build the flat expiry report from ``hit_patents``. Patents without a page are kept, keyed by patent number."""
    molecules = requests.valid.select(
        "request_id", query_smiles="canonical_smiles"
    ).for_join()
    return select_report_columns(patents.join(molecules, "request_id"), "request_id")


def select_report_columns(patents: DataFrame, *keys: str) -> DataFrame:
    """Select the report columns from hit patents that have status columns and ``query_smiles``."""
    return patents.selectExpr(
        *keys,
        "patent_num",
        "query_smiles",
        "nvl(title_id, patent_num) AS report_key",
        *REPORT_VALUE_COLUMNS,
        "fetch_id IS NOT NULL AS page_found",
    )


def deduplicate_report_entries(report: DataFrame, group_column: str) -> DataFrame:
    """Deduplicate by ``group_column``, molecule and ``report_key``, keeping the entry with the highest patent number."""
    selected_values = expr(
        f"max_by(struct({', '.join(REPORT_VALUE_COLUMNS)}), patent_num) AS winner"
    )
    keys = [group_column, "query_smiles", "report_key"]
    return report.groupBy(*keys).agg(selected_values).select(*keys, "winner.*")


def aggregate_by_status(patents: DataFrame, *keys: str) -> DataFrame:
    """Count ``hit_patents`` by status for each request and ``keys``, with the latest expiry among those in force."""
    return patents.groupBy("request_id", *keys).agg(
        expr("count(*) AS patents"),
        expr("count_if(in_force) AS in_force_patents"),
        expr("count_if(status = 'Pending') AS pending_patents"),
        expr("count_if(status IS NULL) AS unknown_patents"),
        expr("max(if(in_force, expiry_date, NULL)) AS covered_until"),
    )


def aggregate_by_owner(
    requests: PreparedRequests, warehouse: Warehouse, fetches: DataFrame
) -> DataFrame:
    """Count total, in-force and unknown hit patents per request and ``owner``, with the latest in-force expiry."""

    def compute_owner_totals(searches: PreparedRequests) -> DataFrame:
        patents = hit_patents(search(searches, warehouse), fetches, "owner")
        totals = aggregate_by_status(patents.fillna(UNKNOWN_OWNER, "owner"), "owner")
        return totals.drop("pending_patents").withColumnRenamed(
            "covered_until", "last_expiry"
        )

    return requests.answer_once(compute_owner_totals)


def assess_clearance(
    requests: PreparedRequests, warehouse: Warehouse, fetches: DataFrame
) -> DataFrame:
    """Return a ``verdict`` per request on whether in-force patents cover its molecule, with the totals by status."""
    totals = requests.answer_once(
        lambda searches: aggregate_by_status(
            hit_patents(search(searches, warehouse), fetches)
        )
    )
    verdict = """CASE WHEN error IS NOT NULL THEN 'invalid' WHEN patents = 0 THEN 'no_claims'
        WHEN in_force_patents > 0 THEN 'in_force' WHEN pending_patents > 0 THEN 'pending'
        WHEN unknown_patents > 0 THEN 'unknown' ELSE 'none_in_force' END AS verdict"""
    request_totals = (
        requests.rows.select("request_id", "error")
        .join(totals, "request_id", "left")
        .fillna(0)
    )
    return request_totals.selectExpr("request_id", verdict, *totals.columns[1:])


def build_request_worklist(
    hits: DataFrame,
    fetches: DataFrame,
    site: str = DEFAULT_SITE,
    batch_size: int = PAGES_PER_BATCH,
) -> DataFrame:
    """List each request's patents that have no successful fetch, in numbered batches for a rate-limited fetcher."""
    fetch_stats = fetches.groupBy("patent_num").agg(
        expr("count(DISTINCT fetch_id) AS attempts"),
        expr(f"any({IS_SUCCESSFUL_FETCH}) AS has_page"),
    )
    request_patents = hits.select("request_id", "patent_num").join(
        prepare_lookup(fetch_stats), "patent_num", "left"
    )
    missing = request_patents.where("has_page IS NOT TRUE").distinct()
    return with_row_number(missing, "position", ["request_id"], ["patent_num"]).select(
        "request_id",
        "patent_num",
        expr(f"int((position - 1) div {batch_size}) AS batch_no"),
        page_url("patent_num", site).alias("url"),
        expr("nvl(attempts, 0) AS attempts"),
    )


def build_fetcher_worklist(
    hits: DataFrame,
    fetches: DataFrame,
    site: str = DEFAULT_SITE,
    batch_size: int = PAGES_PER_BATCH,
) -> DataFrame:
    """Like ``build_request_worklist``, deduplicated across searches: one ``batch_no`` and ``url`` per ``patent_num``."""
    missing = (
        hits.select("patent_num")
        .distinct()
        .join(good_fetches(fetches), "patent_num", "left_anti")
    )
    batch_no = expr(f"int((position - 1) div {batch_size}) AS batch_no")
    numbered = with_row_number(missing, "position", [], ["patent_num"])
    return numbered.select(
        "patent_num", batch_no, page_url("patent_num", site).alias("url")
    )

"""Queries that read molecule files and report on the legal status of search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molclaim.functions.links import DEFAULT_SITE
from molclaim.jobs.load import load_feed
from molclaim.jobs.runs import complete_reports, report_on_runs
from molclaim.jobs.search import export_json, prepare_search, report_on_requests
from molclaim.jobs.workflow import run_workflow
from molclaim.model import Warehouse
from molclaim.operators.compounds import with_duplicate_info
from molclaim.operators.reports import (
    assess_clearance,
    build_expiry_report,
    hit_patents,
    aggregate_by_owner,
    build_request_worklist,
)
from molclaim.operators.search import search
from molclaim.operators.skew import prepare_lookup
from molclaim.plans.common import (
    resolve_output_folder,
    published,
    read_salts,
    restore_feed_files,
)
from molclaim.runtime.scratch import new_scratch_path
from molclaim.sources import molecule_files
from molclaim.sources.json_reports import read_json_lines
from molclaim.sources.molecule_files import (
    SDF_EXTENSIONS,
    SMILES_EXTENSIONS,
    with_run_id,
)
from molclaim.sources.tables import read_table
from molclaim.sources.warehouse import read_stored_tables, read_warehouse


def _restore_uploads(
    spark: SparkSession, data_dir: str, extensions: tuple[str, ...] | None = None
) -> tuple[DataFrame, str]:
    """Restore the uploaded files of archived search runs and return the runs and the upload directory."""
    runs = read_table(spark, data_dir, "search_runs")
    upload_dir = new_scratch_path(spark, "uploads")
    if extensions:
        runs = runs.where(molecule_files.molecule_extension("infile").isin(*extensions))
    return molecule_files.save_uploads(runs, upload_dir), upload_dir


def _read_search_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Warehouse, DataFrame]:
    requests, fetches = (
        read_table(spark, data_dir, name)
        for name in ("search_requests", "page_fetches")
    )
    return requests, read_stored_tables(spark, data_dir), fetches


def smiles_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of every run's SMILES file into a SMILES string and a molecule name."""
    _, upload_dir = _restore_uploads(spark, data_dir, SMILES_EXTENSIONS)
    records = with_run_id(molecule_files.read_smiles_files(spark, upload_dir))
    return records.selectExpr(
        "run_id", "record_no", "smiles", "mol_name", "error IS NULL AS is_valid"
    )


def sdf_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every run's SDF file, returning a molecule or an error for each record."""
    _, upload_dir = _restore_uploads(spark, data_dir, SDF_EXTENSIONS)
    records = with_run_id(
        molecule_files.read_sdf_files(spark, upload_dir, "hydrogen_count", "bits")
    )
    bits_expr = "array_join(bits, ',') AS bits"
    return records.selectExpr(
        "run_id",
        "record_no",
        "mol_name AS title",
        "error",
        "hydrogen_count",
        bits_expr,
        "smiles",
    )


def query_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the valid molecules of all runs to canonical and Kekulé SMILES and flag duplicates."""
    _, upload_dir = _restore_uploads(spark, data_dir)
    count_cols = ("fragments", "atom_count")
    smiles_cols = ("canonical_smiles", "kekule_smiles")
    records = molecule_files.read_molecule_files(
        spark, upload_dir, "structure_key", *count_cols, *smiles_cols
    )
    annotated_records = with_duplicate_info(with_run_id(records).where("error IS NULL"))
    return annotated_records.select(
        "run_id", "record_no", *count_cols, "first_record_no", "runs", *smiles_cols
    )


def search_run_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Execute every search run, from molecule file to JSON report, and return the rows of all reports."""
    _, warehouse, fetches = _read_search_inputs(spark, data_dir)
    snapshot = report_on_runs(
        *_restore_uploads(spark, data_dir),
        warehouse,
        fetches,
        resolve_output_folder(spark, out_dir),
    )
    return snapshot.table("report").drop("query_smiles")


def search_run_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each run's outcome, distinguishing rejected runs and files without molecules from runs with no hits."""
    _, warehouse, fetches = _read_search_inputs(spark, data_dir)
    runs, upload_dir = _restore_uploads(spark, data_dir)
    snapshot = report_on_runs(
        runs, upload_dir, warehouse, fetches, resolve_output_folder(spark, out_dir)
    )
    return snapshot.table("outcomes").drop("report_name")


def page_fetch_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """Load the feed, execute every run without patent pages, then backfill the reports from the fetched pages.

    Returns each hit with its initial worklist entry and whether it remains on the final worklist.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    fetches = read_table(spark, data_dir, "page_fetches")
    warehouse_dir = f"{out_dir}/warehouse"
    report_dir = f"{out_dir}/reports"
    load_feed(
        spark,
        restore_feed_files(spark, data_dir, in_parts=True),
        warehouse_dir,
        read_salts(spark, data_dir),
    )
    runs, upload_dir = _restore_uploads(spark, data_dir)
    initial_snapshot = report_on_runs(
        runs,
        upload_dir,
        read_warehouse(spark, warehouse_dir),
        fetches.limit(0),
        report_dir,
        site,
    )
    final_snapshot = complete_reports(fetches, report_dir)

    report_cols = ("report_key", "expiry", "status", "status_detail")
    hits = (
        final_snapshot.table("report")
        .groupBy("run_id", "patent_num", *report_cols)
        .count()
    )
    pending = final_snapshot.table("worklist").selectExpr(
        "patent_num", "true AS is_listed"
    )
    worklist_hits = hits.join(initial_snapshot.table("worklist"), "patent_num").join(
        pending, "patent_num", "left"
    )
    pending_expr = "is_listed IS TRUE AS still_wanted"
    return worklist_hits.selectExpr(
        "run_id",
        "patent_num",
        "count AS molecules",
        "url",
        "batch_no",
        pending_expr,
        *report_cols,
    )


def patent_expiry_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the stored patents that claim each request's molecule, with their legal status and expiry."""
    return report_on_requests(
        *_read_search_inputs(spark, data_dir), resolve_output_folder(spark, out_dir)
    ).table("report")


def report_json(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the expiry report as nested JSON Lines and read it back with the entry count per request."""
    requests, warehouse, fetches = _read_search_inputs(spark, data_dir)
    requests, warehouse = prepare_search(requests, warehouse, for_report=True)
    report = build_expiry_report(
        hit_patents(search(requests, warehouse), fetches), requests
    )
    entries = read_json_lines(
        export_json(report, resolve_output_folder(spark, out_dir))
    )
    entry_counts = (
        entries.groupBy("request_id").count().withColumnRenamed("count", "entries")
    )
    return entries.join(prepare_lookup(entry_counts), "request_id")


def feed_to_expiry_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a warehouse from the feed files alone and return its expiry report."""
    requests, _, fetches = _read_search_inputs(spark, data_dir)
    feed_dir = restore_feed_files(spark, data_dir, in_parts=True)
    salts = read_salts(spark, data_dir)
    return run_workflow(
        feed_dir, requests, fetches, resolve_output_folder(spark, out_dir), salts
    ).table("report")


def request_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request indicating whether in-force patents cover its molecule, and until when."""
    requests, warehouse, fetches = _read_search_inputs(spark, data_dir)
    return assess_clearance(*prepare_search(requests, warehouse), fetches)


def patent_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the patents that claim each request's molecule by owner, with expiry dates."""
    requests, warehouse, fetches = _read_search_inputs(spark, data_dir)
    return aggregate_by_owner(*prepare_search(requests, warehouse), fetches)


def page_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: str = DEFAULT_SITE,
) -> DataFrame:
    """List the pages still to be fetched for each request, in batches of 50. Publishes ``worklist``."""
    requests, warehouse, fetches = _read_search_inputs(spark, data_dir)
    return published(
        "worklist",
        build_request_worklist(
            search(*prepare_search(requests, warehouse)), fetches, site
        ),
        out_dir,
    )

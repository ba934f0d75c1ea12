"""Search runs. Each run takes a molecule file and one set of options, and produces a JSON report.

Reports are written to ``<out_dir>/<outfile>.json``, or ``<outfile>~<run_id>.json`` for a table of runs. A later search
overwrites only the reports it has hits for. The directory's tables describe the latest search: ``outcomes``,
``report``, ``worklist``, ``refused_runs`` and ``dropped_molecules``. Searching does not require fetched pages:
``worklist`` lists the pages to fetch, and ``complete_reports`` backfills the reports from them.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from molclaim.functions.links import DEFAULT_SITE
from molclaim.jobs.search import REPORTED_PROPERTIES
from molclaim.model import Warehouse
from molclaim.operators.pages import build_status_lookup
from molclaim.operators.reports import (
    build_expiry_report,
    build_fetcher_worklist,
    hit_patents,
    select_report_columns,
)
from molclaim.operators.requests import (
    OPTION_COLUMNS,
    PreparedRequests,
    validate_options,
)
from molclaim.operators.search import CompoundIndex, join_claims
from molclaim.runtime.folders import Folder
from molclaim.runtime.session import run_concurrently
from molclaim.runtime.sized import SizedTable
from molclaim.sources.json_reports import write_json_documents
from molclaim.sources.molecule_files import molecule_extension, read_molecule_files
from molclaim.sources.named_files import readable_name
from molclaim.sources.snapshots import SnapshotDraft, Snapshot, open_snapshot

# File names are limited to 255 bytes, and Hadoop adds five when naming the checksum file.
_MAX_FILE_NAME_BYTES = 250


def report_on_runs(
    runs: DataFrame,
    path: str,
    warehouse: Warehouse,
    fetches: DataFrame,
    out_dir: str,
    site: str = DEFAULT_SITE,
) -> Snapshot:
    """Execute a table of runs. ``file_name`` is the run's input file at ``path``, or null if the file is missing.

    An outfile that is too long for a file name is replaced by its SHA-256; ``outcomes`` lists every ``report_name``.
    """
    spark = runs.sparkSession
    if "report_name" not in runs.columns:
        stems = (_report_stem(), sha2("outfile", 256))
        full_name, hashed_name = (
            concat(stem, lit("~"), "run_id", lit(".json")) for stem in stems
        )
        report_name = when(
            octet_length(full_name) <= _MAX_FILE_NAME_BYTES, full_name
        ).otherwise(hashed_name)
        runs = runs.withColumn("report_name", report_name)
    file_error = when(molecule_extension("infile").isNull(), "infile").when(
        isnull("file_name"), "missing_file"
    )
    runs = validate_options(runs).withColumn(
        "reason", file_error.otherwise(col("option_error"))
    )

    def read_requests() -> PreparedRequests:
        records = read_molecule_files(spark, path, *REPORTED_PROPERTIES)
        records = records.join(
            runs.where("reason IS NULL").select("file_name", "run_id", *OPTION_COLUMNS),
            "file_name",
        )
        return PreparedRequests.write(
            records.withColumn("request_id", struct("run_id", "record_no"))
        )

    draft = open_snapshot(spark, out_dir).draft(empty=True)
    requests, index, _ = run_concurrently(
        spark,
        read_requests,
        lambda: CompoundIndex.of(warehouse),
        lambda: draft.add(
            "refused_runs",
            runs.where("reason IS NOT NULL").select("run_id", "infile", "reason"),
        ),
    )
    matches = index.matches(requests)
    report = build_expiry_report(
        hit_patents(join_claims(matches, warehouse), fetches), requests
    )
    draft.add("report", report.selectExpr("request_id.*", "* EXCEPT (request_id)"))
    dropped = requests.rows.where("error IS NOT NULL").select(
        "run_id", "record_no", "mol_name", "smiles", "error"
    )
    run_concurrently(
        spark,
        lambda: _write_reports(draft, runs, fetches, site),
        lambda: draft.add(
            "outcomes",
            _build_outcomes(runs, requests.rows, matches.rows, draft.table("report")),
        ),
        lambda: draft.add("dropped_molecules", dropped),
    )
    return draft.publish(site=site)


def complete_reports(fetches: DataFrame, out_dir: str) -> Snapshot:
    """Refresh the latest search's reports and worklist from the fetched pages, without rerunning the search."""
    snapshot = open_snapshot(fetches.sparkSession, out_dir)
    runs = snapshot.table("outcomes")
    draft = snapshot.draft()
    hits = snapshot.table("report").select(
        "run_id", "record_no", "patent_num", "query_smiles"
    )
    statuses = build_status_lookup(
        SizedTable.write(hits.select("patent_num").distinct()), fetches
    )
    draft.drop("report")
    draft.drop("worklist")
    draft.add(
        "report",
        select_report_columns(
            hits.join(statuses, "patent_num", "left"), "run_id", "record_no"
        ),
    )
    _write_reports(draft, runs, fetches, snapshot.notes["site"])
    return draft.publish()


def search_file(
    infile: str,
    outfile: str,
    warehouse: Warehouse,
    fetches: DataFrame,
    out_dir: str,
    *,
    search_type: str | None = None,
    threshold: float | None = None,
    after: str | None = None,
    before: str | None = None,
    site: str = DEFAULT_SITE,
) -> Row:
    """Search for the molecules in one SMILES or SDF file and return its ``outcomes`` row. Dates are yyyyMMdd.

    Raises ``ValueError`` if ``infile``, ``outfile`` or an option is invalid.
    """
    spark = fetches.sparkSession
    folder, _, name = infile.rpartition("/")
    run = spark.sql(
        """SELECT 1L AS run_id, localtimestamp() AS submitted_at, :name AS infile, :name AS file_name,
            :outfile AS outfile, string(:search_type) AS search_type, double(:threshold) AS threshold,
            string(:after) AS after_date, string(:before) AS before_date""",
        args=dict(
            name=name,
            outfile=outfile,
            search_type=search_type,
            threshold=threshold,
            after=after,
            before=before,
        ),
    ).withColumn("report_name", concat(_report_stem(), lit(".json")))
    validated_run = (
        validate_options(run)
        .withColumn("extension", molecule_extension("infile"))
        .first()
    )
    if not validated_run.extension or not Folder(spark, folder or ".").has(name):
        raise ValueError("unacceptable infile")
    if validated_run.option_error:
        raise ValueError(f"unacceptable {validated_run.option_error}")
    if len(validated_run.report_name.encode()) > _MAX_FILE_NAME_BYTES:
        raise ValueError(
            f"unacceptable outfile: a file name may have {_MAX_FILE_NAME_BYTES} bytes at most"
        )
    if re.fullmatch("version-[0-9]{8}", outfile):
        raise ValueError(
            "unacceptable outfile: the folder keeps its tables under that name"
        )
    return (
        report_on_runs(run, infile, warehouse, fetches, out_dir, site)
        .table("outcomes")
        .first()
    )


def _report_stem() -> Column:
    return readable_name(expr("nvl(nullif(outfile, ''), 'report')"))


def _write_reports(
    draft: SnapshotDraft, runs: DataFrame, fetches: DataFrame, site: str
) -> None:
    report = draft.table("report")
    run_concurrently(
        runs.sparkSession,
        lambda: write_json_documents(
            report.join(runs.select("run_id", "report_name"), "run_id"),
            draft.folder.path,
        ),
        lambda: draft.add("worklist", build_fetcher_worklist(report, fetches, site)),
    )


def _build_outcomes(
    runs: DataFrame, records: DataFrame, matches: DataFrame, report: DataFrame
) -> DataFrame:
    """Return each run's outcome (its rejection reason, 'no_molecules', 'no_patents' or 'found') and funnel counts."""
    funnel = [
        records.groupBy("run_id").agg(
            expr("count(*) AS records"), expr("count_if(error IS NULL) AS molecules")
        ),
        matches.select("request_id.*")
        .distinct()
        .groupBy("run_id")
        .agg(expr("count(*) AS matched_molecules")),
        report.groupBy("run_id").agg(
            expr("count(DISTINCT record_no) AS claimed_molecules"),
            expr("count(DISTINCT patent_num) AS patents"),
        ),
    ]
    for step in funnel:
        runs = runs.join(step, "run_id", "left")
    count_exprs = (
        f"nvl2(reason, NULL, nvl({name}, 0)) AS {name}"
        for step in funnel
        for name in step.columns[1:]
    )
    outcome_expr = """CASE WHEN reason = 'missing_file' THEN 'infile' WHEN reason IS NOT NULL THEN reason
        WHEN patents > 0 THEN 'found' WHEN molecules > 0 THEN 'no_patents' ELSE 'no_molecules' END AS outcome"""
    return runs.selectExpr(
        "run_id",
        outcome_expr,
        *count_exprs,
        "if(patents > 0, report_name, NULL) AS report_name",
    )

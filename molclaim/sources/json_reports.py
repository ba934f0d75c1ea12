"""Read and write expiry reports as nested JSON: ``{molecule: {patent: [expiry, status, detail]}}``.

One request can match a large fraction of all patents, so a report is never aggregated into a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molclaim.operators.reports import REPORT_VALUE_COLUMNS, deduplicate_report_entries
from molclaim.operators.skew import prepare_lookup
from molclaim.runtime.scratch import materialize_with_metrics
from molclaim.runtime.session import create_empty_dataframe
from molclaim.sources.named_files import write_many_files
from molclaim.sources.snapshots import SnapshotDraft, Snapshot

ENTRIES_PER_LINE = 1000
_LINE_SCHEMA = "request_id bigint, report map<string, map<string, array<string>>>"
_VALUES = f"array({', '.join(REPORT_VALUE_COLUMNS)})"


def write_json_lines(
    report: DataFrame, draft: SnapshotDraft, entries_per_line: int = ENTRIES_PER_LINE
) -> bool:
    """Write a flat report as JSON Lines of the form ``{"request_id": ..., "report": ...}``.

    Large requests are split into lines of about ``entries_per_line`` patents. Files are written to the
    draft's ``json_lines`` location. Returns False, and writes no JSON, if the report is empty.
    """
    entries, (entry_count,) = materialize_with_metrics(
        deduplicate_report_entries(report, "request_id"), "count(*)"
    )
    if not entry_count:
        return False
    lines = (
        entries.join(
            prepare_lookup(entries.groupBy("request_id").count()), "request_id"
        )
        .groupBy(
            "request_id",
            "query_smiles",
            F.expr(f"pmod(xxhash64(report_key), ceil(count / {entries_per_line}))"),
        )
        .agg(
            F.expr(
                f"map_from_entries(sort_array(collect_list(struct(report_key, {_VALUES})))) AS patents"
            )
        )
        .selectExpr("request_id", "map(query_smiles, patents) AS report")
    )
    lines.write.json(draft.add_location("json_lines"), encoding="UTF-8")
    return True


def read_json_lines(snapshot: Snapshot) -> DataFrame:
    """Read a published export and flatten it to one row per request and ``report_key``."""
    spark = snapshot.folder.spark
    lines = create_empty_dataframe(spark, _LINE_SCHEMA)
    if "json_lines" in snapshot:
        lines = spark.read.json(
            snapshot.location("json_lines"), schema=_LINE_SCHEMA, mode="FAILFAST"
        )
    molecules = lines.selectExpr(
        "request_id", "explode(report) AS (query_smiles, patents)"
    )
    entries = molecules.selectExpr(
        "request_id", "query_smiles", "explode(patents) AS (report_key, entry)"
    )
    value_exprs = (
        f"entry[{position}] AS {name}"
        for position, name in enumerate(REPORT_VALUE_COLUMNS)
    )
    return entries.selectExpr("request_id", "report_key", "query_smiles", *value_exprs)


def write_json_documents(report: DataFrame, out_dir: str) -> None:
    """Write one JSON document per ``report_name`` to a file of that name in ``out_dir``.

    Each patent is serialized as a line with its surrounding braces and commas, so files can be streamed. Aggregates
    find the first and last line of each molecule and file, so only the write handles a whole report in one task.
    """
    sort_cols = ["query_smiles", "report_key"]
    join_keys = ["report_name", "query_smiles"]

    def compute_bounds(column: str, *keys: str) -> DataFrame:
        return report.groupBy(*keys).agg(
            F.min(column).alias(f"first_{column}"),
            F.max(column).alias(f"last_{column}"),
        )

    bounds = prepare_lookup(
        compute_bounds("report_key", *join_keys).join(
            compute_bounds("query_smiles", "report_name"), "report_name"
        )
    )
    entries = deduplicate_report_entries(report, "report_name").join(bounds, join_keys)

    def to_json_fragment(expr: str) -> str:
        return f"regexp_extract(to_json({expr}), '(?s).(.*).')"

    line_sql = f"""concat(
        if(report_key = first_report_key AND query_smiles = first_query_smiles, '{{', ''),
        if(report_key = first_report_key, {to_json_fragment("array(query_smiles)")} || ':{{\\n  ', '  '),
        {to_json_fragment(f"map(report_key, {_VALUES})")},
        if(report_key = last_report_key, '}}', ''),
        if(report_key = last_report_key AND query_smiles = last_query_smiles, '}}', ','))"""
    lines = entries.selectExpr("report_name AS name", *sort_cols, f"{line_sql} AS text")
    write_many_files(lines, out_dir, sort_cols)

"""Find the patents that claim a molecule and when they expire: load the feed, run searches and publish reports."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from molclaim.functions.links import DEFAULT_SITE
from molclaim.jobs.load import compact_warehouse, load_feed, rebuild_warehouse
from molclaim.jobs.reshard import SHARD_LINES, reshard_feed
from molclaim.jobs.runs import complete_reports, search_file
from molclaim.jobs.search import report_on_requests
from molclaim.jobs.workflow import run_workflow
from molclaim.model import INPUT_SCHEMAS
from molclaim.operators.disclosure import prepare_watchlist
from molclaim.operators.molecules import COMMON_SALTS, Salts
from molclaim.operators.pages import extract_patent_statuses
from molclaim.operators.requests import DEFAULT_MODE, DEFAULT_THRESHOLD, MODES
from molclaim.plans.catalog import all_queries
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import build_session, create_empty_dataframe
from molclaim.sources.feed_files import list_feed_files
from molclaim.sources.snapshots import Snapshot, open_snapshot, publish_tables
from molclaim.sources.tables import read_with_schema
from molclaim.sources.warehouse import read_stored_tables, read_warehouse
from molclaim.streaming.batches import stream_table
from molclaim.streaming.feed import (
    keep_compound_totals,
    load_landing_files,
    track_publications,
    watch_claims,
)
from molclaim.streaming.fetches import keep_patent_status, watch_fetch_health
from molclaim.streaming.requests import process_search_requests

_PATHS = {
    "feed": "folder of gzip feed files",
    "shards": "folder for the shards",
    "landing": "folder in which new files land",
    "progress": "folder in which the stream keeps its progress",
    "warehouse": "folder of the warehouse",
    "tables": "folder of input tables, each as NAME.parquet",
    "requests": "Parquet table of search requests",
    "pages": "Parquet table of page fetches",
    "watchlist": "Parquet table of the fragments to watch for",
    "out": "folder in which the results are published",
}
# Streaming jobs that need only their input stream: name -> (input table, job).
_SIMPLE_STREAMS = {
    "compound-totals": ("mention_feed", keep_compound_totals),
    "publications": ("mention_feed", track_publications),
    "patent-status": ("page_fetches", keep_patent_status),
    "fetch-health": ("page_fetches", watch_fetch_health),
}


def _run_reshard(spark: SparkSession, args: Namespace) -> None:
    """Split oversized feed files into ordered shards."""
    shards = reshard_feed(
        spark, args.feed, args.shards, args.shard_lines, as_parts=args.as_parts
    )
    print(f"{shards.count()} shards in {args.shards}")


def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Create a warehouse from feed files, or merge new and corrected files into one."""
    _print_tables(load_feed(spark, args.feed, args.warehouse, _load_salts(spark, args)))
    _warn_of_missing_parts(spark, args.feed)


def _run_ingest_stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest feed files into a warehouse as they arrive."""
    folders = (args.landing, args.warehouse, args.progress)
    load_landing_files(
        spark, *folders, _load_salts(spark, args), args.files_per_batch, args.every
    ).awaitTermination()
    _print_tables(open_snapshot(spark, args.warehouse))
    _warn_of_missing_parts(spark, args.landing)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the parts that incremental updates have added to a warehouse, to speed up searches."""
    _print_tables(compact_warehouse(spark, args.warehouse))


def _run_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Create or reset a warehouse from exported tables."""
    _print_tables(
        rebuild_warehouse(read_stored_tables(spark, args.tables), args.warehouse)
    )


def _run_search(spark: SparkSession, args: Namespace) -> None:
    """Search for the molecules in a SMILES or SDF file, and write OUT/OUTFILE.json and the list of pages to fetch."""
    options = {
        name: getattr(args, name)
        for name in ("search_type", "threshold", "after", "before", "site")
    }
    warehouse = read_warehouse(spark, args.warehouse)
    run = search_file(
        args.infile,
        args.outfile,
        warehouse,
        _read_page_fetches(spark, args),
        args.out,
        **options,
    )
    if num_dropped := run.records - run.molecules:
        print(
            f"molclaim: {num_dropped} invalid molecules were not searched for; see dropped_molecules",
            file=sys.stderr,
        )
    if run.outcome == "no_molecules":
        raise ValueError(
            f"{args.infile} holds no valid molecule, so nothing was searched for"
        )
    _print_worklist(open_snapshot(spark, args.out))
    print(
        f"{args.out}/{run.report_name}"
        if run.report_name
        else "no patent was found, so no report was written"
    )


def _run_complete_reports(spark: SparkSession, args: Namespace) -> None:
    """Update the latest search report with newly fetched pages."""
    snapshot = complete_reports(_read_page_fetches(spark, args), args.out)
    _print_tables(snapshot)
    _print_worklist(snapshot)


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run the search requests in a table, and publish the expiry report."""
    requests = read_with_schema(spark, args.requests, "search_requests")
    warehouse = read_warehouse(spark, args.warehouse)
    _print_tables(
        report_on_requests(
            requests,
            warehouse,
            _read_page_fetches(spark, args),
            args.out,
            with_json=args.json,
        )
    )


def _run_workflow(spark: SparkSession, args: Namespace) -> None:
    """Load the feed into OUT/warehouse, search it, and publish the report in OUT/report."""
    requests = read_with_schema(spark, args.requests, "search_requests")
    _print_tables(
        run_workflow(
            args.feed,
            requests,
            _read_page_fetches(spark, args),
            args.out,
            _load_salts(spark, args),
        )
    )


def _run_table_stream(spark: SparkSession, args: Namespace) -> None:
    """Update a table incrementally as Parquet files of feed lines or page fetches arrive."""
    table, job = _SIMPLE_STREAMS[args.name]
    job(
        stream_table(spark, args.landing, table), args.out, args.every
    ).awaitTermination()
    _print_tables(open_snapshot(spark, args.out))


def _run_alert_stream(spark: SparkSession, args: Namespace) -> None:
    """Raise watchlist alerts as Parquet files of feed lines arrive."""
    feed_stream = stream_table(spark, args.landing, "mention_feed")
    fragments = prepare_watchlist(read_with_schema(spark, args.watchlist, "watchlist"))
    watch_claims(
        feed_stream, fragments, args.out, _load_salts(spark, args), args.every
    ).awaitTermination()
    _print_tables(open_snapshot(spark, args.out))


def _run_search_stream(spark: SparkSession, args: Namespace) -> None:
    """Process each search request once as Parquet files of requests arrive."""
    requests = stream_table(spark, args.landing, "search_requests")
    warehouse = read_warehouse(spark, args.warehouse)
    statuses = materialize(extract_patent_statuses(_read_page_fetches(spark, args)))
    process_search_requests(
        requests, warehouse, statuses, args.out, args.every
    ).awaitTermination()
    _print_tables(open_snapshot(spark, args.out))


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and publish its rows as the table 'result'. Any side outputs go to OUT/NAME."""
    query = all_queries()[args.name]
    query_kwargs = (
        {"out_dir": f"{args.out}/{args.name}"}
        if "out_dir" in inspect.signature(query).parameters
        else {}
    )
    _print_tables(
        publish_tables(
            spark, args.out, result=query(spark, args.tables, **query_kwargs)
        )
    )


def _run_show(spark: SparkSession, args: Namespace) -> None:
    """List the tables published in a folder, or print the first rows of one."""
    snapshot = open_snapshot(spark, args.folder)
    if args.table:
        snapshot.table(args.table).show(args.rows, truncate=60)
    else:
        _print_tables(snapshot)


def _load_salts(spark: SparkSession, args: Namespace) -> Salts:
    return (
        read_with_schema(spark, args.salts, "salt_list") if args.salts else COMMON_SALTS
    )


def _read_page_fetches(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.pages is None:
        return create_empty_dataframe(spark, INPUT_SCHEMAS["page_fetches"])
    return read_with_schema(spark, args.pages, "page_fetches")


def _warn_of_missing_parts(spark: SparkSession, feed_dir: str) -> None:
    for (name,) in (
        list_feed_files(spark, feed_dir)
        .where("NOT is_whole")
        .select("file_name")
        .toLocalIterator()
    ):
        print(
            f"molclaim: {name} was not loaded, because its parts are not as many as their names say",
            file=sys.stderr,
        )


def _print_worklist(snapshot: Snapshot) -> None:
    if count := snapshot.rows_written["worklist"]:
        print(
            f"{count} pages to fetch are listed in {snapshot.folder / snapshot.paths['worklist'][0]}"
        )


def _print_tables(snapshot: Snapshot) -> None:
    print(f"version {snapshot.version} of {snapshot.folder.path}")
    for name, paths in sorted(snapshot.paths.items()):
        size = (
            f"{snapshot.rows_written[name]} rows written"
            if name in snapshot.rows_written
            else "files"
        )
        print(f"  {name}: {size} in {', '.join(paths)}")


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job, each setting ``run`` to its handler."""
    parser = ArgumentParser(prog="molclaim", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str, salts: bool = False
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in path_options:
            command.add_argument(f"--{option}", required=True, help=_PATHS[option])
        if "landing" in path_options:
            command.add_argument(
                "--every",
                help="keep running at this interval, such as '10 minutes', instead of once",
            )
        if salts:
            command.add_argument(
                "--salts",
                help="Parquet table of the fragments to strip, instead of the common ones",
            )
        return command

    reshard_cmd = add_command("reshard", _run_reshard, "feed", "shards")
    reshard_cmd.add_argument(
        "--shard-lines", type=int, default=SHARD_LINES, help="default: %(default)s"
    )
    reshard_cmd.add_argument(
        "--as-parts",
        action="store_true",
        help="name the shards so that they load as one file",
    )

    add_command("load", _run_load, "feed", "warehouse", salts=True)

    follow_cmd = add_command(
        "follow", _run_ingest_stream, "landing", "warehouse", "progress", salts=True
    )
    follow_cmd.add_argument(
        "--files-per-batch", type=int, help="default: all that are waiting"
    )

    add_command("compact", _run_compact, "warehouse")
    add_command("rebuild", _run_rebuild, "tables", "warehouse")

    search_cmd = add_command("search", _run_search, "warehouse", "out")
    search_cmd.add_argument("--pages", help=f"{_PATHS['pages']}, if there are any yet")
    search_cmd.add_argument(
        "--site",
        default=DEFAULT_SITE,
        help="where the pages are fetched from; default: %(default)s",
    )
    search_cmd.add_argument("--infile", required=True, help="a .smi, .txt or .sdf file")
    search_cmd.add_argument(
        "--outfile", required=True, help="name of the report, without its extension"
    )
    search_cmd.add_argument(
        "--search-type", choices=MODES, help=f"default: {DEFAULT_MODE}"
    )
    search_cmd.add_argument(
        "--threshold",
        type=float,
        help=f"least Tanimoto similarity; default: {DEFAULT_THRESHOLD}",
    )
    search_cmd.add_argument(
        "--after",
        metavar="YYYYMMDD",
        help="only patents published on or after this day",
    )
    search_cmd.add_argument(
        "--before", metavar="YYYYMMDD", help="only patents published before this day"
    )

    add_command("complete", _run_complete_reports, "pages", "out")

    report_cmd = add_command(
        "report", _run_report, "requests", "warehouse", "pages", "out"
    )
    report_cmd.add_argument(
        "--json",
        action="store_true",
        help="also export the report as nested JSON lines",
    )

    add_command(
        "workflow", _run_workflow, "feed", "requests", "pages", "out", salts=True
    )

    add_command("keep", _run_table_stream, "landing", "out").add_argument(
        "name", choices=_SIMPLE_STREAMS
    )
    add_command("watch", _run_alert_stream, "landing", "watchlist", "out", salts=True)
    add_command("answer", _run_search_stream, "landing", "warehouse", "pages", "out")

    subparsers.add_parser("queries", help="List the ready-made queries.")
    add_command("query", _run_query, "tables", "out").add_argument(
        "name", choices=all_queries(), metavar="NAME"
    )

    show_cmd = add_command("show", _run_show)
    show_cmd.add_argument("folder")
    show_cmd.add_argument("table", nargs="?")
    show_cmd.add_argument("--rows", type=int, default=20, help="default: %(default)s")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:27} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (ValueError, FileNotFoundError) as error:
        print(f"molclaim: {error}", file=sys.stderr)
        return 1
    return 0

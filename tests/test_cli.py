"""End-to-end CLI tests, from feed files to JSON reports. All patents and pages are synthetic."""

import json
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from molclaim.cli import main
from molclaim.jobs.runs import report_on_runs
from molclaim.sources.molecule_files import save_uploads
from molclaim.sources.snapshots import open_snapshot
from molclaim.sources.tables import read_table
from molclaim.sources.warehouse import read_warehouse
from tests.odd_tables import write_tables
from tests.support import (
    build_event_html,
    create_dataframe,
    page,
    table_to_rows,
    build_v2000_molblock,
    write_feed_file,
)

NOW = datetime(2024, 1, 1)
ACTIVE_REPORT_VALUES = ["2031-05-06", "Active", "Expiration prévue"]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Create a directory with feed files and input tables, then run the workflow to build the warehouse and report."""
    base_dir = tmp_path_factory.mktemp("site")
    write_feed_file(
        base_dir / "feed" / "map_1.txt.gz",
        (1, "OCC", "US-1-B2", "2011-05-06", 2, 1),
        (1, "OCC", "US-3-B2", "2011-05-06", 1, 1),
        (2, "CCCO", "US-2-A1", "2015-01-01", 2, 1),
    )
    html = page(
        "US1",
        build_event_html("legal-status", "Active", "Status"),
        build_event_html(
            "legal-status", ACTIVE_REPORT_VALUES[2], ACTIVE_REPORT_VALUES[0]
        ),
    )
    write_tables(
        base_dir,
        page_fetches=[(1, "US1B2", "url", NOW, 200, html)],
        search_requests=[(1, NOW, "C(C)O"), (2, NOW, "C1CC")],
    )
    assert (
        run(
            base_dir,
            "workflow",
            "--feed",
            base_dir / "feed",
            *get_requests_args(base_dir),
            "--out",
            base_dir,
        )
        == 0
    )
    return base_dir


def run(base_dir, *args):
    return main(
        [str(arg) for arg in (*args, "--pages", base_dir / "page_fetches.parquet")]
    )


def get_requests_args(base_dir):
    return "--requests", base_dir / "search_requests.parquet"


def run_search(base_dir, infile, *options):
    path_args = ("--warehouse", base_dir / "warehouse", "--out", infile.parent / "out")
    return run(
        base_dir,
        "search",
        "--infile",
        infile,
        "--outfile",
        "found",
        *path_args,
        *options,
    )


def test_workflow_rerun_writes_report_without_reloading(spark, site):
    assert (
        run(
            site,
            "workflow",
            "--feed",
            site / "feed",
            *get_requests_args(site),
            "--out",
            site,
        )
        == 0
    )
    report = open_snapshot(spark, str(site / "report"))
    assert (open_snapshot(spark, str(site / "warehouse")).version, report.version) == (
        1,
        2,
    )
    files = Path(report.location("json_lines")).glob("*.json")
    (line,) = (line for file in files for line in file.read_text().splitlines())
    assert json.loads(line) == {
        "request_id": 1,
        "report": {"CCO": {"US1": ACTIVE_REPORT_VALUES}},
    }
    assert "prévue" in line
    assert table_to_rows(report.table("rejected_requests")) == [(2, "C1CC", "molecule")]


def test_search_writes_one_json_object(site, tmp_path, capsys):
    (tmp_path / "my molecules.smi").write_text("OC methanol\nnonsense\nCO\nCCC\n")
    assert (
        run_search(site, tmp_path / "my molecules.smi", "--search-type", "substructure")
        == 0
    )
    captured = capsys.readouterr()
    report_path = Path(captured.out.splitlines()[-1])
    assert "1 invalid molecules" in captured.err
    assert report_path.name == "found.json"
    unknown_status = {"US2A1": [None, None, None]}
    assert json.loads(report_path.read_text()) == {
        "CO": {"US1": ACTIVE_REPORT_VALUES, **unknown_status},
        "CCC": unknown_status,
    }


def test_search_without_pages_creates_worklist_and_complete_updates_report(
    spark, site, tmp_path, capsys
):
    warehouse_dir = tmp_path / "warehouse"
    output_dir = tmp_path / "out"
    outfile = "二甲双胍专利检索报告 " + "x" * 60 + "_final"
    (tmp_path / "leads.smi").write_text("CCO\nCCCO\n")
    search_args = [
        "search",
        "--infile",
        tmp_path / "leads.smi",
        "--warehouse",
        warehouse_dir,
        "--out",
        output_dir,
    ]
    assert (
        main(["load", "--feed", str(site / "feed"), "--warehouse", str(warehouse_dir)])
        == 0
    )
    assert (
        main(
            [
                *map(str, search_args),
                "--outfile",
                outfile,
                "--site",
                "https://mirror.test",
            ]
        )
        == 0
    )
    assert "2 pages to fetch" in capsys.readouterr().out
    assert json.loads((output_dir / f"{outfile}.json").read_text())["CCO"] == {
        "US1B2": [None, None, None]
    }
    expected_worklist = [
        (patent_num, 0, f"https://mirror.test/patent/{patent_num}")
        for patent_num in ("US1B2", "US2A1")
    ]
    assert (
        sorted(table_to_rows(open_snapshot(spark, str(output_dir)).table("worklist")))
        == expected_worklist
    )

    assert run(site, "complete", "--out", output_dir) == 0
    assert (
        table_to_rows(open_snapshot(spark, str(output_dir)).table("worklist"))
        == expected_worklist[1:]
    )
    assert run(site, *search_args, "--outfile", "../100%") == 0
    expected_report = {
        "CCO": {"US1": ACTIVE_REPORT_VALUES},
        "CCCO": {"US2A1": [None, None, None]},
    }
    assert [
        json.loads((output_dir / f"{name}.json").read_text())
        for name in (outfile, "..%2F100%")
    ] == [expected_report] * 2


def test_search_fails_on_empty_file_instead_of_reporting_no_patents(
    site, tmp_path, capsys
):
    (tmp_path / "empty.smi").write_text("")
    assert run_search(site, tmp_path / "empty.smi") == 1
    captured = capsys.readouterr()
    assert "no valid molecule" in captured.err and "no patent" not in captured.out


def test_search_without_hits_writes_no_report(site, tmp_path, capsys):
    (tmp_path / "ethanol.sdf").write_text(
        build_v2000_molblock("", "CCO", [(1, 2, 1), (2, 3, 1)])
    )
    assert run_search(site, tmp_path / "ethanol.sdf", "--before", "20110506") == 0
    assert "no patent" in capsys.readouterr().out
    assert not list(tmp_path.rglob("found.json"))


@pytest.mark.parametrize(
    "name, options, blamed",
    [
        ("a.csv", [], "infile"),
        ("a.smi", ["--threshold", "1"], "threshold"),
        ("a.smi", ["--after", "1961"], "after"),
        ("a.smi", ["--outfile", "检" * 100], "outfile"),
        ("a.smi", ["--outfile", "version-00000002"], "outfile"),
    ],
)
def test_search_rejects_invalid_arguments(
    site, tmp_path, capsys, name, options, blamed
):
    (tmp_path / name).write_text("CCO")
    assert run_search(site, tmp_path / name, *options) == 1
    assert f"unacceptable {blamed}" in capsys.readouterr().err


def test_runs_with_same_outfile_write_separate_reports(spark, site, tmp_path):
    files = [
        ("a.smi", "CCO"),
        ("b.txt", "CCCO\nC1CC"),
        ("c.smi", "CCCCC"),
        ("d.smi", None),
    ]
    runs_df = create_dataframe(
        spark,
        [(run_id, NOW, *file, "same") for run_id, file in enumerate(files, 1)],
        "search_runs",
    )
    uploads_dir = str(tmp_path / "uploads")
    warehouse = read_warehouse(spark, str(site / "warehouse"))
    fetches_df = read_table(spark, str(site), "page_fetches")
    snapshot = report_on_runs(
        save_uploads(runs_df, uploads_dir),
        uploads_dir,
        warehouse,
        fetches_df,
        str(tmp_path / "out"),
    )
    assert {
        path.name: json.loads(path.read_text())
        for path in (tmp_path / "out").glob("*~*.json")
    } == {
        "same~1.json": {"CCO": {"US1": ACTIVE_REPORT_VALUES}},
        "same~2.json": {"CCCO": {"US2A1": [None, None, None]}},
    }
    assert table_to_rows(snapshot.table("refused_runs"), "run_id", "reason") == [
        (4, "missing_file")
    ]
    assert table_to_rows(
        snapshot.table("dropped_molecules"), "run_id", "record_no", "error"
    ) == [(2, 2, "syntax")]


def test_answer_deduplicates_redelivered_requests(spark, site, tmp_path):
    (tmp_path / "landing").mkdir()
    path_args = (
        "--landing",
        tmp_path / "landing",
        "--warehouse",
        site / "warehouse",
        "--out",
        tmp_path / "out",
    )
    for name in ("1.parquet", "2.parquet"):
        shutil.copy(site / "search_requests.parquet", tmp_path / "landing" / name)
        assert run(site, "answer", *path_args) == 0
    snapshot = open_snapshot(spark, str(tmp_path / "out"))
    assert snapshot.version == 2
    assert snapshot.rows_written == {"answers": 2, "report": 1, "rejected_requests": 1}


def test_follow_is_idempotent_after_checkpoint_loss(spark, site, tmp_path):
    path_args = (
        "--landing",
        site / "feed",
        "--warehouse",
        site / "warehouse",
        "--progress",
        tmp_path,
    )
    assert main(["follow", *map(str, path_args)]) == 0
    assert open_snapshot(spark, str(site / "warehouse")).version == 1


def test_lists_runs_and_shows_builtin_query(site, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert "patent_status" in capsys.readouterr().out
    assert (
        main(["query", "patent_status", "--tables", str(site), "--out", str(tmp_path)])
        == 0
    )
    assert main(["show", str(tmp_path), "result"]) == 0
    assert "2031-05-06" in capsys.readouterr().out

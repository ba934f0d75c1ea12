"""Tests for loading and resharding feed files. All lines, including the corrupt ones, are synthetic."""

import gzip
from datetime import datetime
from unittest.mock import patch

import pytest
from molclaim.jobs.reshard import reshard_feed
from molclaim.operators.feed import clean_lines
from molclaim.operators.molecules import COMMON_SALTS
from molclaim.operators.requests import prepare_requests
from molclaim.operators.search import CompoundIndex
from molclaim.operators.staging import StagedFeed
from molclaim.runtime.folders import Folder
from molclaim.runtime.scratch import materialize
from molclaim.sources.feed_files import read_feed_files, with_file_seq
from molclaim.sources.snapshots import open_snapshot
from molclaim.sources.warehouse import read_warehouse
from molclaim.streaming.feed import load_landing_files
from tests.support import create_dataframe, table_to_rows, write_feed_file


def read_warehouse_mentions(spark, warehouse_dir):
    warehouse = read_warehouse(spark, str(warehouse_dir))
    mentions_df = warehouse.dated_mentions.join(
        warehouse.compounds.select("compound_id", "smiles"), "compound_id"
    )
    return {
        (*row[:3], row[3].year)
        for row in table_to_rows(
            mentions_df, "smiles", "patent_num", "freq", "pub_date"
        )
    }


def test_defers_incomplete_multipart_file_without_blocking_others(spark, tmp_path):
    dirs = [str(tmp_path / name) for name in ("landing", "warehouse", "progress")]

    def write_and_load(**file_by_patent):
        for patent_num, name in file_by_patent.items():
            write_feed_file(
                tmp_path / "landing" / name, (1, "CCO", patent_num, "2001-01-01", 2, 1)
            )
        load_landing_files(spark, *dirs).awaitTermination()
        return {
            patent_num
            for (patent_num,) in table_to_rows(
                open_snapshot(spark, dirs[1]).table("patents"), "patent_num"
            )
        }

    assert write_and_load(US1="map_1.txt.gz~1of2.txt.gz", US3="map_2.txt.gz") == {"US3"}
    assert write_and_load(US2="map_1.txt.gz~2of2.txt.gz") == {"US1", "US2", "US3"}


def test_part_files_yield_same_rows_as_original_files(session, tmp_path):
    for name in ("map_10.txt.gz", "map_2.txt.gz"):
        write_feed_file(
            tmp_path / "feed" / name,
            *((n, "C", name, "2001-01-01", 2, n) for n in range(45)),
        )
    reshard_feed(
        session, str(tmp_path / "feed"), str(tmp_path / "parts"), 2, as_parts=True
    )
    original_rows, part_rows = (
        sorted(table_to_rows(read_feed_files(session, str(tmp_path / name))))
        for name in ("feed", "parts")
    )
    assert len(list((tmp_path / "parts").glob("*.gz"))) == 46
    assert part_rows == original_rows


def test_staged_compound_is_own_substructure_regardless_of_double_bond_positions(spark):
    timestamp = datetime(2001, 1, 1)
    smiles_by_id = dict(enumerate(["CC1=C(C)C=CC=CC=C1", "CC1=CC=CC=CC=C1C"]))
    lines = [
        (
            "f",
            n,
            timestamp,
            f"SCHEMBL{n}",
            smiles,
            "KEY",
            "1",
            "US1",
            "2001-01-01",
            "2",
            "1",
        )
        for n, smiles in smiles_by_id.items()
    ]
    staged = StagedFeed(
        clean_lines(with_file_seq(create_dataframe(spark, lines, "mention_feed"))),
        COMMON_SALTS,
    )
    requests = prepare_requests(
        create_dataframe(
            spark,
            [(n, timestamp, smiles) for n, smiles in smiles_by_id.items()],
            "search_requests",
        )
    )
    matches_df = CompoundIndex(materialize(staged.compounds)).substructure(requests)
    assert sorted(table_to_rows(matches_df, "request_id", "compound_id")) == [
        (0, 0),
        (1, 1),
    ]


def test_rerun_completes_interrupted_reshard(spark, tmp_path):
    feed_dir = tmp_path / "feed"
    shards_dir = tmp_path / "shards"
    content = "".join(f'{n}\t"é\\\t\n\n' for n in range(11)).encode()
    feed_dir.mkdir()
    (feed_dir / "big.txt.gz").write_bytes(gzip.compress(content))
    original_rename = Folder.rename

    def fail_on_third_shard(folder, old, new):
        if new == "big_3.txt.gz":
            raise InterruptedError
        original_rename(folder, old, new)

    with patch.object(Folder, "rename", fail_on_third_shard), pytest.raises(
        InterruptedError
    ):
        reshard_feed(spark, str(feed_dir), str(shards_dir), 5)
    reshard_feed(spark, str(feed_dir), str(shards_dir), 5)

    shard_paths = sorted(shards_dir.glob("*.gz"))
    assert [path.name for path in shard_paths] == [
        f"big_{n}.txt.gz" for n in range(1, 6)
    ]
    assert (
        b"".join(gzip.decompress(path.read_bytes()) for path in shard_paths) == content
    )
    assert gzip.decompress((feed_dir / "big.txt.gz").read_bytes()) == content
    with pytest.raises(ValueError, match="shards of 5 lines"):
        reshard_feed(spark, str(feed_dir), str(shards_dir), 6)
    with pytest.raises(ValueError, match="no shards"):
        reshard_feed(spark, str(feed_dir), str(feed_dir), 5)
    (feed_dir / "big.txt.gz").write_bytes(gzip.compress(content.replace(b"7", b"8")))
    with pytest.raises(ValueError, match="big.txt.gz has changed"):
        reshard_feed(spark, str(feed_dir), str(shards_dir), 5)

"""Tests for the shuffle size of substructure searches with many patterns."""

import random

import pytest

from molclaim.operators.molecules import (
    SUBSTRUCTURE_INDEX,
    SUBSTRUCTURE_QUERY,
    compute_properties,
)
from molclaim.operators.substructure import count_paths, find_substructure_matches
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import BROADCAST_BYTES, TILE_ROWS
from molclaim.runtime.sized import SizedTable
from tests.support import create_dataframe, table_to_rows
from tests.test_scaling import get_shuffle_write_bytes


def generate_chain_smiles(seed, atom_count):
    return "".join(random.Random(seed).choices("CNOS", k=atom_count))


def build_substructure_queries(spark, smiles_list):
    properties_df = compute_properties(
        create_dataframe(
            spark, enumerate(smiles_list), "request_id long, smiles string"
        ),
        *SUBSTRUCTURE_QUERY,
    )
    return SizedTable.write(properties_df.select("request_id", *SUBSTRUCTURE_QUERY))


def build_substructure_index(spark, smiles_list):
    return materialize(
        compute_properties(
            create_dataframe(spark, enumerate(smiles_list), "stored_compounds"),
            *SUBSTRUCTURE_INDEX,
        )
    )


@pytest.mark.parametrize("is_broadcast", [True, False])
def test_candidate_pairs_for_many_patterns_are_not_shuffled(spark, is_broadcast):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, BROADCAST_BYTES.default * is_broadcast)
    # Every compound passes the prefilter for every alkane pattern, but matches only the first.
    queries = build_substructure_queries(
        session, ["C" * atom_count for atom_count in range(8, 208)]
    )
    compounds_df = build_substructure_index(
        session, [f"CCCCCCCC[{n}OH]" for n in range(1, 301)]
    )
    shuffle_bytes_before = get_shuffle_write_bytes(session)
    actual = table_to_rows(
        find_substructure_matches(queries, compounds_df, count_paths(compounds_df)),
        "request_id",
        "compound_id",
    )
    assert sorted(actual) == [(0, n) for n in range(300)]
    assert get_shuffle_write_bytes(session) - shuffle_bytes_before < 3 * 200 * 300


def test_pattern_is_not_shuffled_once_per_path(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    queries = build_substructure_queries(
        session, [generate_chain_smiles(n, 60) for n in range(500)]
    )
    compounds_df = build_substructure_index(session, [generate_chain_smiles(7, 70)])
    path_count = queries.rows.selectExpr("sum(size(paths))").first()[0]
    shuffle_bytes_before = get_shuffle_write_bytes(session)
    actual = table_to_rows(
        find_substructure_matches(queries, compounds_df, count_paths(compounds_df)),
        "request_id",
        "compound_id",
    )
    assert actual == [(7, 0)]
    assert get_shuffle_write_bytes(session) - shuffle_bytes_before < 70 * path_count


def test_compounds_in_single_file_are_not_shuffled_once_per_path(spark):
    session = spark.newSession()
    session.conf.set(TILE_ROWS.setting, 100)
    queries = build_substructure_queries(
        session, [generate_chain_smiles(n, 20) for n in range(150)]
    )
    compounds = SizedTable.write(
        build_substructure_index(
            session, [generate_chain_smiles(n, 60) for n in range(500)]
        ).coalesce(1)
    )
    shuffle_bytes_before = get_shuffle_write_bytes(session)
    matches_df = find_substructure_matches(
        queries, compounds.rows, count_paths(compounds.rows)
    )
    assert sorted(table_to_rows(matches_df, "request_id", "compound_id")) == [
        (n, n) for n in range(150)
    ]
    assert get_shuffle_write_bytes(session) - shuffle_bytes_before < sum(
        compounds.column_bytes.values()
    )

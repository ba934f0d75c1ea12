"""Tests for block joins: each pair is compared once, task size is bounded, and rows are not shuffled once per key."""

import random
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from molclaim.operators.blocks import compare_across, compare_within
from molclaim.operators.molecules import (
    SUBSTRUCTURE_INDEX,
    SUBSTRUCTURE_QUERY,
    compute_properties,
)
from molclaim.operators.similarity import find_similar_pairs, similarity_join
from molclaim.operators.substructure import (
    _build_anchors,
    _screen_compounds,
    count_paths,
    find_substructure_matches,
)
from molclaim.runtime.session import BLOCK_ROWS, BROADCAST_BYTES
from molclaim.runtime.sized import SizedTable
from tests.support import create_dataframe, table_to_rows
from tests.test_scaling import (
    FINGERPRINT_SCHEMA,
    as_fingerprint,
    get_shuffle_write_bytes,
)


@pytest.fixture
def unbroadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, 0)
    return session


def test_compares_each_pair_once_in_bounded_blocks(unbroadcast):
    def cross_join(left, right):
        pairs = product(left["id"].to_pylist(), right["id"].to_pylist())
        yield pa.RecordBatch.from_pylist(
            [dict(a=a, b=b, side=max(len(left), len(right))) for a, b in pairs]
        )

    unbroadcast.conf.set(BLOCK_ROWS.setting, 20)
    unbroadcast.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    table = SizedTable.write(unbroadcast.range(90))
    schema = StructType.fromDDL("a long, b long, side long")
    for pairs_df in (
        compare_across(table, table.rows, cross_join, schema),
        compare_within(table, cross_join, schema),
    ):
        actual = table_to_rows(pairs_df)
        assert sorted(row[:2] for row in actual) == list(product(range(90), repeat=2))
        assert max(block_size for *_, block_size in actual) <= 40


def test_streams_large_right_block_in_batches(spark):
    def get_batch_sizes(left, right):
        yield pa.record_batch({"held": [len(left)], "streamed": [len(right)]})

    schema = StructType.fromDDL("held long, streamed long")
    left_sizes, right_sizes = zip(
        *table_to_rows(
            compare_across(
                SizedTable.write(spark.range(5)),
                spark.range(450_000),
                get_batch_sizes,
                schema,
            )
        )
    )
    assert set(left_sizes) == {5}
    assert sum(right_sizes) == 450_000
    assert max(right_sizes) <= 50_000


def test_compares_large_buffered_block_in_batches(spark):
    def get_batch_sizes(left, right):
        yield pa.record_batch({"left": [len(left)], "right": [len(right)]})

    schema = StructType.fromDDL("left long, right long")
    batch_sizes = table_to_rows(
        compare_within(SizedTable.write(spark.range(330_000)), get_batch_sizes, schema)
    )
    assert sum(left * right for left, right in batch_sizes) == 330_000**2
    assert max(map(max, batch_sizes)) <= 50_000


@pytest.mark.parametrize("is_self_join", [False, True])
def test_fingerprints_are_not_shuffled_once_per_key(unbroadcast, is_self_join):
    rows = [
        (n, *as_fingerprint(random.Random(n // 2).sample(range(1024), 80)))
        for n in range(2000)
    ]
    fingerprints_df = SizedTable.write(
        create_dataframe(unbroadcast, rows, f"b int, {FINGERPRINT_SCHEMA}")
    ).rows
    queries = SizedTable.write(
        fingerprints_df.where("b < 500").selectExpr(
            "* EXCEPT (b)", "b AS a", "0.55D AS threshold"
        )
    )
    bytes_before = get_shuffle_write_bytes(unbroadcast)
    matches_df = (
        find_similar_pairs(fingerprints_df, "b", 0.55)
        if is_self_join
        else similarity_join(queries, fingerprints_df)
    )
    assert len(table_to_rows(matches_df)) == 1000
    assert get_shuffle_write_bytes(unbroadcast) - bytes_before < (
        1300 if is_self_join else 700
    ) * len(rows)


def test_compounds_are_not_shuffled_once_per_path(unbroadcast):
    rng = random.Random(1)
    chains = [(n, "".join(rng.choices("CNOS", k=60))) for n in range(500)]
    fragments = list(enumerate(map("".join, product("CNOS", repeat=5))))
    compounds, requests = (
        SizedTable.write(
            compute_properties(
                create_dataframe(unbroadcast, rows, f"{key} long, smiles string"),
                *SUBSTRUCTURE_QUERY,
            )
        )
        for key, rows in (
            ("compound_id", [*chains, (-1, "C1C")]),
            ("request_id", fragments),
        )
    )
    queries = requests.select("request_id", *SUBSTRUCTURE_QUERY)
    path_counts = count_paths(compounds.rows)
    actual = sorted(
        table_to_rows(
            find_substructure_matches(queries, compounds.rows, path_counts),
            "request_id",
            "compound_id",
        )
    )
    assert actual == [
        (a, b)
        for a, fragment in fragments
        for b, chain in chains
        if fragment in chain or fragment[::-1] in chain
    ]

    anchors = _build_anchors(queries, path_counts)
    compound_index = compounds.select("compound_id", *SUBSTRUCTURE_INDEX)
    bytes_before = get_shuffle_write_bytes(unbroadcast)
    assert table_to_rows(_screen_compounds(anchors, compound_index.rows))
    assert get_shuffle_write_bytes(unbroadcast) - bytes_before < sum(
        compound_index.column_bytes.values()
    )

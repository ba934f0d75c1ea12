"""Tests that query plans for large and skewed tables return exact results and distribute work across tasks."""

import random
import re
from collections import Counter
from datetime import datetime
from itertools import accumulate, combinations, product
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from molclaim.operators.graphs import connected_components
from molclaim.operators.ordering import with_lag, with_running_sums
from molclaim.operators.pages import build_status_lookup
from molclaim.operators.similarity import find_similar_pairs, similarity_join
from molclaim.operators.skew import (
    TILE_COLUMNS,
    salt_join_keys,
    join_many_to_one,
    tiled_join,
)
from molclaim.plans.catalog import all_queries
from molclaim.runtime.session import BROADCAST_BYTES, TILE_ROWS, default_partition_count
from molclaim.runtime.sized import SizedTable
from molclaim.sources.tables import read_table
from tests.support import assert_same_rows, create_dataframe, table_to_rows

FINGERPRINT_SCHEMA = "bit_count int, bits array<smallint>, fingerprint array<bigint>"


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def generate_random_bit_sets(count, seed):
    """Sample subsets of a few base sets of widely varying sizes to cover the full similarity range."""
    base_sets = [
        random.Random(size).sample(range(1024), size) for size in (2, 5, 20, 100, 700)
    ]
    rng = random.Random(seed)
    return [
        frozenset(rng.sample(base, rng.randint(len(base) // 2, len(base))))
        for base in rng.choices(base_sets, k=count)
    ]


def as_fingerprint(bits):
    words = np.packbits(np.isin(np.arange(1024), list(bits)), bitorder="little").view(
        "<i8"
    )
    return len(bits), sorted(bits), words.tolist()


def tanimoto(left, right):
    return len(left & right) / len(left | right)


def test_tiled_join_bounds_tile_size_and_matches_plain_join_on_hot_key(cramped):
    left_df, right_df = (
        cramped.range(150).selectExpr("if(id % 3 = 0, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    for salted_df in salt_join_keys(left_df, right_df, ["key"]):
        assert salted_df.groupBy("key", *TILE_COLUMNS).count().agg(
            F.max("count")
        ).first()[0] <= 2 * TILE_ROWS.of(cramped)
    assert sorted(table_to_rows(tiled_join(left_df, right_df, ["key"]))) == sorted(
        table_to_rows(left_df.join(right_df, "key"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_key_without_aqe(spark, how):
    session = spark.newSession()
    settings = {
        BROADCAST_BYTES.setting: 0,
        TILE_ROWS.setting: 10,
        "spark.sql.adaptive.enabled": False,
    }
    for setting, value in settings.items():
        session.conf.set(setting, value)
    skewed_df = session.range(1500).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 1)) AS key", "id"
    )
    lookup_df = session.range(0, 1500, 2).selectExpr("id AS key", "-id AS value")
    joined_rows = table_to_rows(
        join_many_to_one(skewed_df, SizedTable.measure(lookup_df), "key", how).select(
            "*", spark_partition_id()
        )
    )
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        table_to_rows(skewed_df.join(lookup_df, "key", how)),
    )
    assert (
        max(
            Counter(
                partition_id for key, *_, partition_id in joined_rows if key == 0
            ).values()
        )
        < 300
    )


@pytest.mark.parametrize("sized", [SizedTable.write, SizedTable.measure])
def test_broadcast_eligibility_uses_measured_bytes(spark, sized):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.setting, 10_000)
    table = sized(
        session.range(10).selectExpr("id", "struct(repeat('x', 2000)) AS long_text")
    )
    assert table.count == 10
    assert not table.fits_broadcast
    assert table.select("id").fits_broadcast


@pytest.mark.parametrize("master, tasks", [("local[4]", 4), ("yarn", 900)])
def test_default_partition_count_uses_local_cores_or_cluster_shuffle_partitions(
    master, tasks
):
    context = SimpleNamespace(master=master, defaultParallelism=4)
    assert (
        default_partition_count(
            SimpleNamespace(
                sparkContext=context, conf={"spark.sql.shuffle.partitions": "900"}
            )
        )
        == tasks
    )


def test_running_sums_and_lag_carry_across_partitions_of_large_group(cramped):
    df = cramped.range(300).selectExpr("int(id > 250) AS key", "id")
    summed_df = with_running_sums(df, {"total": col("id")}, ["key"], ["id"])
    actual = sorted(
        table_to_rows(
            with_lag(summed_df, "before", col("id"), ["key"], ["id"]),
            "id",
            "total",
            "before",
        )
    )
    groups = (range(251), range(251, 300))
    assert actual == [
        row for ids in groups for row in zip(ids, accumulate(ids), [None, *ids])
    ]


def test_connected_components_handles_long_chain_and_star_graphs(cramped):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1150)]
    edges_df = create_dataframe(cramped, edges, "a bigint, b bigint").repartition(12)
    components = dict(table_to_rows(connected_components(edges_df)))
    assert len(components) == 451
    assert len(set(components.values())) == 2
    assert all(components[a] == components[b] for a, b in edges)


def test_similarity_join_matches_brute_force_across_thresholds(session):
    corpus = [*generate_random_bit_sets(60, seed=1), frozenset(range(55))]
    thresholds = [1e-300, 0.3, 0.5, 0.6, 0.7, 0.75, 0.9, 0.999] * 5
    queries = [
        *zip(generate_random_bit_sets(40, seed=2), thresholds),
        (frozenset(range(100)), 0.55),
    ]
    query_rows = [
        (a, threshold, *as_fingerprint(bits))
        for a, (bits, threshold) in enumerate(queries)
    ]
    corpus_rows = [(b, *as_fingerprint(bits)) for b, bits in enumerate(corpus)]
    matches_df = similarity_join(
        SizedTable.write(
            create_dataframe(
                session, query_rows, f"a int, threshold double, {FINGERPRINT_SCHEMA}"
            )
        ),
        create_dataframe(
            session,
            [*corpus_rows, (-1, None, None, None)],
            f"b int, {FINGERPRINT_SCHEMA}",
        ),
    )
    expected = [
        (a, b, tanimoto(query_bits, corpus_bits))
        for (a, (query_bits, threshold)), (b, corpus_bits) in product(
            enumerate(queries), enumerate(corpus)
        )
        if tanimoto(query_bits, corpus_bits) >= threshold
    ]
    assert sorted(table_to_rows(matches_df, "a", "b", "tanimoto")) == expected


def test_similarity_join_codegen_stays_below_jit_method_size_limit(spark, capsys):
    rows = [
        (n, *as_fingerprint(bits))
        for n, bits in enumerate(generate_random_bit_sets(20, seed=4))
    ]
    corpus_df = SizedTable.write(
        create_dataframe(spark, rows, f"b int, {FINGERPRINT_SCHEMA}")
    ).rows
    matches_df = similarity_join(
        SizedTable.write(
            corpus_df.selectExpr("* EXCEPT (b)", "b AS a", "0.7D AS threshold")
        ),
        corpus_df,
    )
    assert matches_df.collect()
    matches_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


@pytest.mark.parametrize("least", [0.5, 0.75])
def test_similarity_self_join_matches_brute_force(cramped, least):
    bit_sets = generate_random_bit_sets(80, seed=3)
    df = create_dataframe(
        cramped,
        [(n, *as_fingerprint(bits)) for n, bits in enumerate(bit_sets)],
        f"id int, {FINGERPRINT_SCHEMA}",
    )
    actual = sorted(
        tuple(sorted(pair))
        for pair in table_to_rows(find_similar_pairs(df, "id", least), "a", "b")
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(bit_sets)), 2)
        if tanimoto(bit_sets[a], bit_sets[b]) >= least
    ]


def get_shuffle_write_bytes(spark):
    """Return the total shuffle bytes written so far by all tasks in the application."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_status_lookup_parses_only_pages_of_matched_patents(cramped):
    fetches_df = create_dataframe(
        cramped,
        [(n, f"US{n}", "url", datetime(2024, 1, 1), 200, "<p>") for n in range(9)],
        "page_fetches",
    )
    hits = SizedTable.write(
        create_dataframe(
            cramped, [(1, "US2"), (2, "US2")], "request_id int, patent_num string"
        )
    )
    assert table_to_rows(build_status_lookup(hits, fetches_df), "patent_num") == [
        ("US2",)
    ]


def test_feed_clean_prunes_unused_columns(spark, data_root, capsys):
    plan = get_query_plan(
        all_queries()["feed_clean"](spark, f"{data_root}/sf0.001"), capsys
    )
    assert not re.search("inchi_key|corpus_freq|Python", plan)


def test_ranking_applies_partial_limit_before_shuffle(spark, data_root, capsys):
    plan = get_query_plan(
        all_queries()["top_claimed_by_year"](spark, f"{data_root}/sf0.001"), capsys
    )
    assert "row_number(), 20, Partial" in plan

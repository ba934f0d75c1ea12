"""Check every built-in query against a brute-force reference, on sample data and on edge cases with large-scale plans."""

from __future__ import annotations

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from statistics import mean, median
from zlib import crc32

import duckdb
import numpy as np
import pytest
from molclaim.model import INPUT_SCHEMAS
from molclaim.plans.catalog import all_queries, duckdb_sql, has_sql
from tests.odd_tables import write_edge_case_tables
from tests.plain import chemistry, results
from tests.plain.world import ReferenceModel, group_by
from tests.support import assert_same_rows, table_to_rows

QUERIES = all_queries()
QUERIES_WITH_REFERENCE = [name for name in QUERIES if hasattr(results, name)]
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
IMPLEMENTATION_DEFINED_COLUMNS = {
    "compound_desalt": ["parent_smiles"],
    "compound_canonicalize": ["exact_key"],
    "stereoisomer_groups": ["isomeric_smiles"],
    "sdf_source": ["smiles"],
    "query_standardize": ["canonical_smiles", "kekule_smiles"],
    "patent_expiry_report": ["query_smiles"],
    "feed_to_expiry_report": ["query_smiles"],
    "report_json": ["query_smiles"],
}


def parametrize_queries(*names):
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module", params=["given", "odd"])
def dataset(request, spark, cramped, tmp_path_factory):
    if request.param == "given":
        return spark, f"{request.getfixturevalue('data_root')}/sf0.01"
    return cramped, write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module")
def world(dataset):
    return ReferenceModel(dataset[1])


@pytest.fixture(scope="module")
def running(request, dataset):
    """Run the selected queries in a thread pool, since on small tables each spends most of its time waiting."""
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    query_names = dict.fromkeys(
        spec.params["name"] for spec in callspecs if spec and "name" in spec.params
    )
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(lambda name: QUERIES[name](*dataset).toArrow(), name)
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name):
    return running[name].result()


@parametrize_queries(*QUERIES)
def test_has_documented_columns_and_unique_key(name, result):
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    (row,) = (line for line in docs.splitlines() if line.startswith(f"| `{name}` |"))
    columns = row.strip("| ").rpartition("| ")[2].split(", ")
    assert [column.strip("*") for column in columns] == result.column_names
    key_columns = [column.strip("*") for column in columns if column.startswith("**")]
    assert len(set(table_to_rows(result, *key_columns))) == len(result)


@parametrize_queries(*QUERIES_WITH_SQL)
def test_matches_duckdb_result(name, result, world):
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{world.data_dir}/{table}.parquet'"
        )
    expected = connection.sql(duckdb_sql(name))
    assert list(expected.columns) == result.column_names
    assert_same_rows(table_to_rows(result), expected.fetchall())


@parametrize_queries("compound_desalt")
def test_parent_smiles_matches_desalted_isomer(result, world):
    for smiles, parent in table_to_rows(result, "smiles", "parent_smiles"):
        assert (
            chemistry.same_isomer(
                chemistry.try_parse_smiles(parent), world.parent(smiles)
            )
            if parent
            else not world.parent(smiles)
        )


@parametrize_queries("compound_canonicalize")
def test_exact_key_matches_structure(result, world):
    pairs = set(table_to_rows(result, "structure_id", "exact_key"))
    assert len(pairs) == len(dict(pairs))
    for structure_id, key in pairs:
        assert chemistry.same_structure(
            chemistry.try_parse_smiles(key), world.compounds[structure_id]
        ) and not set(key) & set("@/\\")


@parametrize_queries("stereoisomer_groups")
def test_isomeric_smiles_matches_isomer(result, world):
    for compound_id, smiles in table_to_rows(result, "compound_id", "isomeric_smiles"):
        assert chemistry.same_isomer(
            chemistry.try_parse_smiles(smiles), world.compounds[compound_id]
        )


@parametrize_queries("sdf_source", "query_standardize")
def test_record_smiles_matches_source_molecule(name, result, world):
    molecules = {
        (record.run.run_id, record.number): record.molecule for record in world.records
    }
    for column in IMPLEMENTATION_DEFINED_COLUMNS[name]:
        for run_id, record_no, smiles in table_to_rows(
            result, "run_id", "record_no", column
        ):
            if molecule := molecules[run_id, record_no]:
                parsed = chemistry.try_parse_smiles(smiles)
                assert chemistry.same_isomer(parsed, molecule)
                for atom_id, atom in parsed.atoms.items():
                    assert atom.lower == (
                        column != "kekule_smiles"
                        and 12 in parsed.types[atom_id].values()
                    )
            else:
                assert smiles is None


@parametrize_queries("patent_expiry_report", "feed_to_expiry_report", "report_json")
def test_query_smiles_matches_requested_molecule(result, world):
    for request_id, smiles in set(table_to_rows(result, "request_id", "query_smiles")):
        assert chemistry.same_isomer(
            chemistry.try_parse_smiles(smiles), world.requests[request_id].molecule
        )


@parametrize_queries("claim_graph_centrality")
def test_pagerank_is_within_tolerance(result, world):
    node_index = {
        node: index
        for index, node in enumerate(table_to_rows(result, "node_kind", "node_id"))
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for patent_id, claimed_ids in world.claim_sets.items():
        adjacency[
            node_index["patent", patent_id],
            [node_index["compound", compound_id] for compound_id in claimed_ids],
        ] = 1
    adjacency += adjacency.T
    exact_scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(0),
        np.full(len(node_index), 0.15),
    )
    assert result["degree"].to_pylist() == adjacency.sum(0).tolist()
    np.testing.assert_allclose(result["score"].to_numpy(), exact_scores, rtol=1e-3)


@parametrize_queries("approx_distinct_coverage")
def test_distinct_counts_are_within_tolerance(result, world):
    groups = {}
    for by_year, by_field in ((1, 1), (1, 0), (0, 1), (0, 0)):
        groups |= group_by(
            world.clean_lines(),
            lambda line: (line.published.year * by_year, line.field * by_field),
        )
    assert_same_rows(
        table_to_rows(result, "pub_year", "field_code", "lines"),
        [(*key, len(lines)) for key, lines in groups.items()],
    )
    for year, field, _, compound_count, patent_count in table_to_rows(result):
        assert compound_count == pytest.approx(
            len({line.compound for line in groups[year, field]}), rel=0.05, abs=2
        )
        assert patent_count == pytest.approx(
            len({line.patent for line in groups[year, field]}), rel=0.05, abs=2
        )


@parametrize_queries("approx_freq_quantiles")
def test_quantile_rank_error_is_within_tolerance(result, world):
    mentions_by_field = group_by(
        world.table("stored_mentions"), lambda mention: mention.field_code
    )
    assert (
        len(set(table_to_rows(result, "field_code", "pct")))
        == len(result)
        == 5 * len(mentions_by_field)
    )
    for field, percentile, count, freq in table_to_rows(result):
        ranks = [
            rank
            for rank, value in enumerate(
                sorted(m.freq for m in mentions_by_field[field]), 1
            )
            if value == freq
        ]
        assert (
            count == len(mentions_by_field[field])
            and min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.005 * count + 1
        )


@parametrize_queries("approx_similar_pairs")
def test_approx_similar_pairs_have_high_recall(result, world):
    actual = {(a, b): score for a, b, score in table_to_rows(result)}
    assert (
        len(result) == len(actual) >= math.floor(0.9 * len(world.loose_pairs))
        and actual.items() <= world.loose_pairs.items()
    )
    assert all(
        pair in actual for pair, score in world.loose_pairs.items() if score == 1
    )


@parametrize_queries("approx_nearest_known")
def test_approx_nearest_neighbors_have_high_recall(result, world):
    assert sorted(result["compound_id"].to_pylist()) == sorted(
        world.loaded.compounds.keys() - world.stored.compounds.keys()
    )
    within_tolerance = []
    for compound_id, nearest_id, score in table_to_rows(result):
        scores = {
            key: chemistry.tanimoto(world.loaded.compounds[compound_id], molecule)
            for key, molecule in world.compounds.items()
        }
        assert (
            score is None if nearest_id is None else score == scores[nearest_id] >= 0.6
        )
        if (best_score := max(scores.values(), default=0)) >= 0.6:
            within_tolerance.append((score or 0) >= best_score - 0.02)
    assert sum(within_tolerance) >= math.floor(0.9 * len(within_tolerance))


def compute_roc_auc(labels, scores):
    positives, negatives = (
        np.array([s for s, label in zip(scores, labels) if label == is_positive])
        for is_positive in (True, False)
    )
    return np.mean([(np.sign(score - negatives).mean() + 1) / 2 for score in positives])


@parametrize_queries("claim_classifier")
def test_claim_classifier_beats_frequency_baseline(result, world):
    freq_totals = Counter()
    for mention in world.mentions:
        if mention.field_code != 2 and mention.published >= datetime(2017, 1, 1):
            freq_totals[mention.compound_id, mention.patent_id] += mention.freq
    expected = [
        (compound_id, patent_id, compound_id in world.claim_sets.get(patent_id, ()))
        for compound_id, patent_id in freq_totals
    ]
    assert_same_rows(table_to_rows(result.drop_columns("score")), expected)
    labels = result["claimed"].to_pylist()
    scores = result["score"].to_pylist()
    assert all(0 <= score <= 1 for score in scores)
    if len(result) >= 500:
        baseline_scores = [
            freq_totals[pair]
            for pair in table_to_rows(result, "compound_id", "patent_id")
        ]
        assert (
            compute_roc_auc(labels, scores)
            >= compute_roc_auc(labels, baseline_scores) + 0.03
        )


def validate_and_split_patents(result, reference, label_column):
    """Validate the ``held_out`` and label columns, then return the labelled training and held-out rows."""
    expected = [
        (key, crc32(key.encode()) % 5 == 0, getattr(reference.page(key), label_column))
        for key in reference.stored.patents
    ]
    assert_same_rows(
        table_to_rows(result, "patent_num", "held_out", label_column), expected
    )
    assert result.columns[-1].null_count == 0
    return (
        [
            row
            for row in table_to_rows(result)
            if row[1] == is_held_out and row[2] is not None
        ]
        for is_held_out in (False, True)
    )


@parametrize_queries("expiry_estimator")
def test_expiry_estimator_beats_median_baseline(result, world):
    def get_days_to_expiry(row):
        return (row[2] - world.stored.patents[row[0]].date()).days

    training, held_out = validate_and_split_patents(result, world, "expiry_date")
    if len(held_out) >= 40:
        median_days = median(map(get_days_to_expiry, training))
        assert mean(abs((row[3] - row[2]).days) for row in held_out) < mean(
            abs(get_days_to_expiry(row) - median_days) for row in held_out
        )


@parametrize_queries("in_force_classifier")
def test_in_force_classifier_beats_base_rate(result, world):
    training, held_out = validate_and_split_patents(result, world, "in_force")
    if len(held_out) >= 40:
        base_rate = mean(row[2] for row in training)
        assert mean((row[3] - row[2]) ** 2 for row in held_out) <= 0.9 * mean(
            (base_rate - row[2]) ** 2 for row in held_out
        )


@parametrize_queries("chemical_space_map")
def test_within_cluster_variance_is_below_total_variance(result, world):
    def compute_squared_centroid_distances(compound_ids):
        points = np.array(
            [
                [world.compounds[key].mask >> bit & 1 for bit in range(1024)]
                for key in compound_ids
            ]
        )
        return ((points - points.mean(0)) ** 2).sum(1)

    assert_same_rows(
        table_to_rows(result, "compound_id", "bit_count"),
        [(key, len(m.bits)) for key, m in world.compounds.items()],
    )
    clusters = group_by(table_to_rows(result), lambda row: row[2])
    assignments = {
        (world.compounds[row[0]].mask, row[2]) for row in table_to_rows(result)
    }
    assert len(clusters) <= 20 and len(assignments) == len(dict(assignments))
    for cluster_id, members in clusters.items():
        assert cluster_id == min(members)[0]
        np.testing.assert_allclose(
            [row[3] for row in members],
            compute_squared_centroid_distances(row[0] for row in members),
            atol=1e-9,
        )
    if len(result) >= 100:
        assert (
            sum(result["distance"].to_pylist())
            <= 0.96 * compute_squared_centroid_distances(world.compounds).sum()
        )

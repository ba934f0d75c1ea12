"""Tests for greedy set cover of patents: correctness across batches and task memory usage for large requests."""

import random
import tracemalloc
from datetime import datetime

import numpy as np
import pyarrow as pa

from molclaim.operators.set_cover import (
    _greedy_set_cover,
    _rebatch_by_request,
    select_covering_patents,
)
from tests.support import create_dataframe, table_to_rows


def compute_expected_set_cover(claims):
    while claims:
        compounds_by_patent = {
            patent: {
                compound for claim_patent, compound in claims if claim_patent == patent
            }
            for patent, _ in claims
        }
        best_patent = min(
            compounds_by_patent,
            key=lambda patent: (-len(compounds_by_patent[patent]), patent),
        )
        claims = [
            (patent, compound)
            for patent, compound in claims
            if compound not in compounds_by_patent[best_patent]
        ]
        yield best_patent[1], len(compounds_by_patent[best_patent]), len(
            {compound for _, compound in claims}
        )


def test_set_cover_is_computed_per_request_regardless_of_batch_boundaries(spark):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)
    patents = [(datetime(2000 + n % 3, 1, 1), f"US{n}") for n in range(30)]
    sizes = [1, 8, 2, 90, 3, 16, 1, 1, 40] * 3
    requests = [
        [(rng.choice(patents), rng.randrange(25) << 33) for _ in range(size)]
        for size in sizes
    ]
    hits = [
        (n, *patent, compound)
        for n, claims in enumerate(requests)
        for patent, compound in claims
    ]
    schema = (
        "request_id long, pub_date timestamp_ntz, patent_num string, compound_id long"
    )
    expected = [
        (n, rank, *selection)
        for n, claims in enumerate(requests)
        for rank, selection in enumerate(compute_expected_set_cover(claims), 1)
    ]
    assert (
        sorted(
            table_to_rows(
                select_covering_patents(create_dataframe(session, hits, schema))
            )
        )
        == expected
    )


def test_large_request_has_bounded_peak_memory_per_claim():
    indices = np.arange(30_000)
    columns = dict(
        request_id=indices * 0,
        pub_date=indices * 0,
        patent_num=indices.astype(str),
        compound_id=indices % 3,
    )
    claims = pa.table(
        columns | dict(opens_request=indices == 0, opens_patent=indices >= 0)
    )
    tracemalloc.start()
    try:
        (selected_patents,) = map(
            _greedy_set_cover, _rebatch_by_request(claims.to_batches(1000))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert selected_patents["patent_num"].to_pylist() == ["0", "1", "2"]
    assert peak_bytes < 120 * len(claims)

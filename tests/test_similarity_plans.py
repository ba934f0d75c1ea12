"""Tests for similarity search plan selection and shuffle size."""

import random

from molclaim.operators.similarity import similarity_join
from molclaim.runtime.sized import SizedTable
from tests.support import create_dataframe, table_to_rows
from tests.test_scaling import (
    FINGERPRINT_SCHEMA,
    as_fingerprint,
    get_query_plan,
    get_shuffle_write_bytes,
)


def test_large_query_set_uses_block_join_on_packed_fingerprints(spark, capsys):
    rows = [
        (n, *as_fingerprint(random.Random(n // 2).sample(range(1024), 60)))
        for n in range(1200)
    ]
    corpus_df = SizedTable.write(
        create_dataframe(spark, rows, f"b int, {FINGERPRINT_SCHEMA}")
    ).rows
    queries = SizedTable.write(
        corpus_df.selectExpr(
            "* EXCEPT (b)", "b AS a", "if(b % 2 = 0, 0.3D, 0.9D) AS threshold"
        )
    )
    matches_df = similarity_join(queries, corpus_df)
    assert "MapInArrow" in get_query_plan(matches_df, capsys)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    assert sorted(table_to_rows(matches_df, "a", "b")) == [
        (a, b) for a in range(1200) for b in sorted({a, a ^ 1})
    ]
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 700 * len(rows)

import random
from collections import defaultdict

import numpy as np
import pytest

from molclaim.llm.bpe import Tokenizer
from molclaim.llm.token_ledger import (
    TokenLedger,
    count_tokens,
    count_words,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from molclaim.sources.snapshots import SnapshotDraft
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, create_dataframe, table_to_rows

DOCS_SCHEMA = "source string, lang string, text string"
TOKENIZERS = {
    "words": count_words,
    "bytes": Tokenizer({bytes([byte]): byte for byte in range(256)}).count,
}


def run_count_tokens(spark, rows):
    return count_tokens(create_dataframe(spark, rows, DOCS_SCHEMA), TOKENIZERS)


def reference_totals(rows):
    totals = defaultdict(lambda: np.zeros(3, int))
    for source, lang, text in rows:
        num_bytes = len((text or "").encode())
        totals[source, lang, "words"] += (
            1,
            len((text or "").replace("数据", "数 据").split()),
            num_bytes,
        )
        totals[source, lang, "bytes"] += (1, num_bytes, num_bytes)
    return [(*group_key, *counts.tolist()) for group_key, counts in totals.items()]


def test_totals_match_full_recount_after_insert_update_and_delete(spark, tmp_path):
    rng = random.Random(0)
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [
        (
            rng.choice(["a", "b", None]),
            rng.choice(["en", None]),
            generate_text(seed, seed),
        )
        for seed in range(60)
    ]
    updated_rows = [("c", lang, f"{text} more") for _, lang, text in rows[:20]]
    deleted_rows, unchanged_rows = (
        [row for row in rows[20:] if (row[0] == "a") == is_deleted]
        for is_deleted in (True, False)
    )
    batches = [
        (build_insert_deltas(run_count_tokens(spark, rows)), rows),
        (
            build_update_deltas(
                run_count_tokens(spark, rows[:20]),
                run_count_tokens(spark, updated_rows),
            ),
            updated_rows + rows[20:],
        ),
        (
            build_delete_deltas(run_count_tokens(spark, deleted_rows)),
            updated_rows + unchanged_rows,
        ),
        (
            build_insert_deltas(run_count_tokens(spark, [])),
            updated_rows + unchanged_rows,
        ),
    ]
    assert ledger.totals().isEmpty()
    for batch_id, (deltas, current_rows) in enumerate(batches):
        assert ledger.commit(deltas, batch_id)
        assert not TokenLedger(spark, str(tmp_path)).commit(batches[0][0], 0)
        assert_same_rows(table_to_rows(ledger.totals()), reference_totals(current_rows))
    assert set(table_to_rows(ledger.journal(), "batch_id")) == {("0",), ("1",), ("2",)}
    corpus_totals = ledger.rollup().where("level = 'corpus'").drop("level")
    assert_same_rows(
        table_to_rows(corpus_totals),
        reference_totals(
            (None, None, text) for *_, text in updated_rows + unchanged_rows
        ),
    )


def test_commit_retried_after_publish_failure_is_applied_exactly_once(
    spark, tmp_path, monkeypatch
):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [("a", "en", "one two")]
    ledger.commit(build_insert_deltas(run_count_tokens(spark, rows)), "first")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotDraft, "publish", lambda draft: 1 / 0)
        ledger.commit(build_insert_deltas(run_count_tokens(spark, rows)), "second")
    assert_same_rows(table_to_rows(ledger.totals()), reference_totals(rows))
    assert ledger.commit(build_insert_deltas(run_count_tokens(spark, rows)), "second")
    assert_same_rows(table_to_rows(ledger.totals()), reference_totals(rows * 2))


def test_handles_out_of_order_delete_and_insert(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    counts = run_count_tokens(spark, [("a", "en", "one two")])
    ledger.commit(build_delete_deltas(counts), 2)
    assert set(table_to_rows(ledger.totals(), "documents")) == {(-1,)}
    ledger.commit(build_insert_deltas(counts), 1)
    assert ledger.totals().isEmpty()


def test_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [(None, None, text) for _, text in EDGE_CASE_ROWS]
    ledger = TokenLedger(spark, str(tmp_path))
    docs = create_dataframe(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "'x' AS tokens", "1 AS tokenizer", "2 AS documents", "3 AS bytes"
    )
    ledger.commit(build_insert_deltas(count_tokens(docs, TOKENIZERS)), "odd")
    assert_same_rows(table_to_rows(ledger.totals()), reference_totals(rows))

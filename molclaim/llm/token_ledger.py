"""Token totals for a changing corpus, maintained incrementally with signed deltas instead of full recounts.

A delta is a row keyed by ``source``, ``lang`` and ``tokenizer`` with signed counts of ``documents``, ``tokens`` and
``bytes``. Totals are sums of deltas, so commit cost scales with batch size and batches can be applied in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, map_from_arrays

from molclaim.llm.batches import with_computed_columns
from molclaim.llm.bpe import ENCODE_BATCH_BYTES
from molclaim.llm.words import Words, lower_case
from molclaim.runtime.session import create_empty_dataframe
from molclaim.sources.snapshots import Snapshot, open_snapshot

GROUP_COLUMNS = ("source", "lang", "tokenizer")
MEASURE_COLUMNS = ("documents", "tokens", "bytes")

_DELTAS_SCHEMA = "source string, lang string, tokenizer string, documents bigint, tokens bigint, bytes bigint"
_TABLE_SCHEMAS = {
    "totals": _DELTAS_SCHEMA,
    "journal": f"{_DELTAS_SCHEMA}, batch_id string",
    "batches": "batch_id string",
}

# Returns the token count of each text in a batch.
TokenCounter = Callable[[pa.Array], np.ndarray]


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the whitespace-delimited tokens in each text."""
    return Words(texts, lower_case).counts


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, TokenCounter]) -> DataFrame:
    """Replace ``text`` with ``bytes`` and ``tokens`` counts, emitting one row per document and ``tokenizer`` version.

    Texts are not truncated, null text is treated as empty, and rows are not deduplicated. Existing columns with
    these names are replaced; others are preserved.
    """
    broadcast_counters = docs.sparkSession.sparkContext.broadcast(
        list(tokenizers.values())
    )

    def count_batch(texts: pa.Array) -> list[list]:
        return [
            np.stack(
                [counter(texts) for counter in broadcast_counters.value], axis=1
            ).tolist()
        ]

    docs_with_bytes = docs.drop("tokenizer").withColumn(
        "bytes", expr("bigint(nvl(octet_length(text), 0))")
    )
    counts = with_computed_columns(
        docs_with_bytes,
        "text",
        count_batch,
        "tokens array<bigint>",
        chunk_size=ENCODE_BATCH_BYTES,
    )
    by_tokenizer = explode(map_from_arrays(lit(list(tokenizers)), "tokens")).alias(
        "tokenizer", "tokens"
    )
    return counts.select(expr("* EXCEPT (tokens)"), by_tokenizer)


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for inserted documents from their ``count_tokens`` rows. Null counts are treated as 0."""
    measure_exprs = (
        f"bigint(nvl({name}, 0)) AS {name}" for name in ("tokens", "bytes")
    )
    return counts.selectExpr(*GROUP_COLUMNS, "1L AS documents", *measure_exprs)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build negative deltas for deleted documents from their original ``count_tokens`` rows."""
    return build_insert_deltas(counts).withColumns(
        {name: -col(name) for name in MEASURE_COLUMNS}
    )


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas from the old and new rows of documents whose counts, source or language changed."""
    return build_delete_deltas(before).union(build_insert_deltas(after))


class TokenLedger:
    """Token totals stored in a directory. Commits are atomic; if two conflict, one fails and can be retried."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply a batch unless its id is already committed, and return whether it was applied.

        Commits are idempotent, so this is safe for replay after a failure and as a ``foreachBatch`` handler. A null
        source or language forms its own group, and groups whose measures all reach 0 are dropped. An out-of-order
        delete shows as a negative total until its insert arrives. An empty batch only records its id.
        """
        snapshot = open_snapshot(self._spark, self._path)
        if (
            not self._table(snapshot, "batches")
            .where(col("batch_id") == str(batch_id))
            .isEmpty()
        ):
            return False
        draft = snapshot.draft()
        batch_id_col = lit(str(batch_id)).alias("batch_id")
        draft.add("journal", _aggregate_deltas(deltas).select("*", batch_id_col))
        batch_totals = (
            draft.last_written("journal")
            .where(col("batch_id") == str(batch_id))
            .drop("batch_id")
        )
        if "totals" in draft:
            draft.drop("totals")
        draft.add(
            "totals",
            _aggregate_deltas(self._table(snapshot, "totals").union(batch_totals)),
        )
        draft.add("batches", self._spark.range(1, numPartitions=1).select(batch_id_col))
        draft.publish()
        return True

    def totals(self) -> DataFrame:
        """Return the current totals by source, language and tokenizer."""
        return self._table(open_snapshot(self._spark, self._path), "totals")

    def journal(self) -> DataFrame:
        """Return the aggregated deltas committed by each ``batch_id``."""
        return self._table(open_snapshot(self._spark, self._path), "journal")

    def rollup(self) -> DataFrame:
        """Return per-tokenizer totals with all subtotals. ``level`` distinguishes subtotal nulls from null values."""
        levels = "array('source and language', 'source', 'language', 'corpus')"
        grouping_sets = [
            ["tokenizer", *dimensions]
            for dimensions in (["source", "lang"], ["source"], ["lang"], [])
        ]
        level = expr(f"{levels}[2 * grouping(source) + grouping(lang)] AS level")
        return (
            self.totals()
            .groupingSets(grouping_sets, *GROUP_COLUMNS)
            .agg(level, *(F.sum(name).alias(name) for name in MEASURE_COLUMNS))
        )

    def _table(self, snapshot: Snapshot, name: str) -> DataFrame:
        return (
            snapshot.table(name)
            if name in snapshot
            else create_empty_dataframe(self._spark, _TABLE_SCHEMAS[name])
        )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    sums = deltas.groupBy(*GROUP_COLUMNS).agg(
        *(expr(f"nvl(sum({name}), 0) AS {name}") for name in MEASURE_COLUMNS)
    )
    return sums.where(" OR ".join(f"{name} != 0" for name in MEASURE_COLUMNS))

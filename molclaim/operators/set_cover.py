"""Greedy set cover per request: select a small set of patents that together claim all matching compounds.

The greedy algorithm is sequential, but a patent that outranks every patent it shares an uncovered compound
with is guaranteed to be selected with its current gain. These dominant patents are selected in parallel until
the rest of a request fits in one task. Selection order is recovered afterwards, since gains never increase.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, rank

from molclaim.operators.ordering import with_running_sums
from molclaim.operators.skew import prepare_lookup
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import TASK_ROWS, partition_count_for_rows
from molclaim.runtime.shipping import ship_package
from molclaim.runtime.sized import SizedTable

_PATENT_KEY = ["request_id", "pub_date", "patent_num"]
_COMPOUND_KEY = ["request_id", "compound_id"]


def select_covering_patents(hits: DataFrame) -> DataFrame:
    """Greedily select patents per request by most uncovered compounds, breaking ties by date, then patent number."""
    task_rows = TASK_ROWS.of(hits.sparkSession)
    uncovered_claims = SizedTable.write(
        hits.select(*_PATENT_KEY, "compound_id").distinct()
    )
    totals = uncovered_claims.rows.groupBy("request_id").agg(
        count_distinct("compound_id").alias("compounds")
    )
    selections = []
    while uncovered_claims.count > task_rows:
        large_requests = SizedTable.write(
            uncovered_claims.rows.groupBy("request_id")
            .count()
            .where(col("count") > task_rows)
        )
        if not large_requests.count:
            break
        dominant = materialize(
            _select_dominant_patents(
                uncovered_claims.rows.join(
                    large_requests.for_join(), "request_id", "left_semi"
                )
            )
        )
        selections.append(dominant)
        covered = uncovered_claims.rows.join(dominant, _PATENT_KEY).select(
            *_COMPOUND_KEY
        )
        uncovered_claims = SizedTable.write(
            uncovered_claims.rows.join(covered, _COMPOUND_KEY, "left_anti")
        )
    selected = reduce(
        DataFrame.unionByName, selections, _solve_cover_locally(uncovered_claims)
    )
    ranked = with_running_sums(
        selected.join(prepare_lookup(totals), "request_id").withColumn(
            "fewest", -col("new_compounds")
        ),
        {"pick_no": lit(1), "covered": col("new_compounds")},
        ["request_id"],
        ["fewest", "pub_date", "patent_num"],
    )
    return ranked.selectExpr(
        "request_id",
        "int(pick_no) AS pick_no",
        "patent_num",
        "new_compounds",
        "compounds - covered AS remaining",
    )


def _select_dominant_patents(uncovered_claims: DataFrame) -> DataFrame:
    """Select patents that rank first for every uncovered compound they claim."""
    gains = prepare_lookup(
        uncovered_claims.groupBy(*_PATENT_KEY).agg(expr("-count(*) AS fewest"))
    )
    best_patent = expr("min(struct(fewest, pub_date, patent_num)) AS best")
    best_per_compound = (
        uncovered_claims.join(gains, _PATENT_KEY)
        .groupBy(*_COMPOUND_KEY)
        .agg(best_patent)
        .select("request_id", "best.*")
    )
    compound_counts = best_per_compound.groupBy(*_PATENT_KEY, "fewest").agg(
        expr("count(*) AS new_compounds")
    )
    return compound_counts.where("new_compounds = -fewest").drop("fewest")


def _solve_cover_locally(uncovered_claims: SizedTable) -> DataFrame:
    """Solve requests that each fit in one task. Spark sorts the claims, so tasks break ties by row position."""
    spark = uncovered_claims.rows.sparkSession
    ship_package(spark)
    schema = uncovered_claims.rows.selectExpr(
        *_PATENT_KEY, "0L AS new_compounds"
    ).schema
    tiebreak_window = Window.partitionBy("request_id").orderBy("pub_date", "patent_num")
    row_number = F.row_number().over(tiebreak_window)
    patent_rank = rank().over(tiebreak_window)
    partitioned = uncovered_claims.rows.repartition(
        partition_count_for_rows(spark, uncovered_claims.count), "request_id"
    )
    flagged = partitioned.withColumns(
        {"opens_request": row_number == 1, "opens_patent": row_number == patent_rank}
    )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for claims in _rebatch_by_request(batches):
            yield from _greedy_set_cover(claims).to_batches()

    return flagged.mapInArrow(solve_partition, schema)


def _rebatch_by_request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows on request boundaries. Each table is at most the size of one request plus one input batch."""
    buffer = []
    for batch in filter(len, batches):
        request_starts = np.flatnonzero(batch["opens_request"])
        if len(request_starts) and (buffer or request_starts[-1]):
            yield pa.Table.from_batches([*buffer, batch.slice(0, request_starts[-1])])
            buffer = [batch.slice(request_starts[-1])]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _greedy_set_cover(claims: pa.Table) -> pa.Table:
    """Run lazy greedy set cover on complete requests, which share a heap but track coverage separately.

    Gains never increase, so a patent's gain is recomputed only when it reaches the top of the heap. Each entry
    is a packed integer: the negated gain in the high bits, and the patent's index in the low 32 as a tiebreaker.
    """
    encoded_ids = (
        claims["compound_id"]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    compounds = memoryview(
        np.unique(
            np.cumsum(claims["opens_request"]) << 32 | encoded_ids, return_inverse=True
        )[1]
    )
    patent_starts = np.flatnonzero(claims["opens_patent"])
    offsets = memoryview(np.append(patent_starts, len(claims)))
    gains = np.zeros(len(claims), np.int64)
    heap = np.sort(-np.diff(offsets) << 32 | np.arange(len(patent_starts))).tolist()
    covered = bytearray(len(claims))
    while heap:
        negated_gain, patent_idx = divmod(heapq.heappop(heap), 1 << 32)
        uncovered = [
            compound
            for compound in compounds[offsets[patent_idx] : offsets[patent_idx + 1]]
            if not covered[compound]
        ]
        if len(uncovered) == -negated_gain:
            gains[offsets[patent_idx]] = len(uncovered)
            for compound in uncovered:
                covered[compound] = True
        elif uncovered:
            heapq.heappush(heap, -len(uncovered) << 32 | patent_idx)
    return (
        claims.select(_PATENT_KEY)
        .filter(gains > 0)
        .append_column("new_compounds", pa.array(gains[gains > 0]))
    )

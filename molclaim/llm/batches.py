"""Helpers for applying NumPy functions to a DataFrame in size-bounded chunks and summing per-task results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from molclaim.runtime.shipping import ship_package

# Small enough for the arrays derived from one chunk to fit in a CPU core's cache.
CHUNK_BYTES = 1 << 18
_ELEMENTS_PER_SLICE = 1 << 12


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose ``column`` holds at most ``size`` bytes or elements, plus one whole value."""
    for batch in filter(len, batches):
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        lengths = length_fn(batch[column]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield batch[start:end]


def with_computed_columns(
    df: DataFrame,
    source_col: str,
    compute: Callable[[pa.Array], Sequence],
    fields_ddl: str,
    *,
    keep_source: bool = False,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``fields_ddl`` by applying ``compute`` to each chunk of ``source_col``."""
    ship_package(df.sparkSession)
    new_fields = StructType.fromDDL(fields_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    dropped_cols = (
        {*new_fields.names} if keep_source else {*new_fields.names, source_col.lower()}
    )
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_cols
    ]
    output_cols = [*(df.columns[i] for i in passthrough_indices), *new_fields.names]
    # Use temporary aliases because dotted or duplicate column names cannot be passed to the Python worker.
    aliases = [
        "source" if name.lower() == source_col.lower() else f"_{i}"
        for i, name in enumerate(df.columns)
    ]
    df = df.toDF(*aliases)
    schema = StructType([*(df.schema[i] for i in passthrough_indices), *new_fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "source", chunk_size):
            computed = map(pa.array, compute(chunk["source"]), arrow_types)
            yield pa.record_batch(
                [*chunk.select(passthrough_indices).columns, *computed],
                names=schema.names,
            )

    return df.mapInArrow(process_batches, schema).toDF(*output_cols)


def sum_over_texts(
    docs: DataFrame,
    summarize: Callable[[Iterator[pa.Array]], np.ndarray],
    shape: tuple[int, ...],
    chunk_size: int = CHUNK_BYTES,
) -> np.ndarray:
    """Apply ``summarize`` to each partition's ``text`` chunks and return the element-wise sum of the results.

    The arrays are split into slices and summed on the executors, so only the total is collected to the driver.
    """
    ship_package(docs.sparkSession)
    schema = "start bigint, numbers binary"

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        values = (
            summarize(
                chunk["text"] for chunk in iter_chunks(batches, "text", chunk_size)
            )
            .astype(np.float32)
            .ravel()
        )
        starts = range(0, len(values), _ELEMENTS_PER_SLICE)
        yield _slices_to_batch(
            {start: values[start : start + _ELEMENTS_PER_SLICE] for start in starts}
        )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(*batch.to_pydict().values()):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    values, np.float32
                ).astype(np.float64)
        yield _slices_to_batch(sums)

    total = np.zeros(math.prod(shape))
    slices_df = (
        docs.select("text")
        .mapInArrow(summarize_partition, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
    )
    for start, values in slices_df.collect():
        total[start : start + _ELEMENTS_PER_SLICE] = np.frombuffer(values, np.float64)
    return total.reshape(shape)


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        start: values.tobytes() for start, values in slices.items() if values.any()
    }
    return pa.record_batch(
        {
            "start": pa.array(nonzero, pa.int64()),
            "numbers": pa.array(nonzero.values(), pa.binary()),
        }
    )

"""Tables with size statistics, used to choose between broadcast and shuffle joins."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from molclaim.runtime.scratch import materialize_with_metrics
from molclaim.runtime.session import BROADCAST_BYTES

# Per-row overhead in a join's hash table, excluding the column values.
_ROW_OVERHEAD_BYTES = 48


@dataclass(frozen=True)
class SizedTable:
    """A materialized DataFrame with upper bounds on its row count and each column's in-memory size in bytes."""

    rows: DataFrame
    count: int
    column_bytes: Mapping[str, int]

    @classmethod
    def write(cls, df: DataFrame, **extra_aggs: str) -> Self:
        """Materialize and measure ``df`` in one pass. ``extra_aggs`` maps subclass fields to SQL aggregates."""
        materialized_df, (count, column_bytes, *extra_values) = (
            materialize_with_metrics(df, *_size_metrics_sql(df), *extra_aggs.values())
        )
        return cls(
            materialized_df,
            count,
            dict(zip(df.columns, column_bytes)),
            **dict(zip(extra_aggs, extra_values)),
        )

    @classmethod
    def measure(cls, df: DataFrame) -> Self:
        """Measure ``df`` without materializing it. Use when rereading it is as cheap as reading a copy."""
        count, column_bytes = df.selectExpr(*_size_metrics_sql(df)).first()
        return cls(df, count, dict(zip(df.columns, column_bytes)))

    def where(self, condition: Column | str) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: str, **aliases: str) -> Self:
        """Select the given columns; ``new="old"`` selects a column under an alias."""
        projection = {name: name for name in columns} | aliases
        df = self.rows.selectExpr(
            *(f"{source} AS {alias}" for alias, source in projection.items())
        )
        return replace(
            self,
            rows=df,
            column_bytes={
                alias: self.column_bytes[source] for alias, source in projection.items()
            },
        )

    def shrunk_to(self, df: DataFrame) -> Self:
        """Reuse these bounds for a derived ``df``, which must not add rows, longer values or non-numeric columns."""
        column_bytes = {
            name: self.column_bytes.get(name, 8 * self.count) for name in df.columns
        }
        return replace(self, rows=df, column_bytes=column_bytes)

    def union(self, other: SizedTable) -> Self:
        column_bytes = {
            name: size + other.column_bytes[name]
            for name, size in self.column_bytes.items()
        }
        return type(self)(
            self.rows.unionByName(other.rows), self.count + other.count, column_bytes
        )

    @property
    def fits_broadcast(self) -> bool:
        estimated_bytes = self.count * _ROW_OVERHEAD_BYTES + sum(
            self.column_bytes.values()
        )
        return estimated_bytes <= BROADCAST_BYTES.of(self.rows.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small enough, otherwise a sort-merge join hint."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")


def _size_metrics_sql(df: DataFrame) -> tuple[str, str]:
    """Build SQL expressions for the row count and an array of column sizes in bytes."""
    size_exprs = (
        f"nvl(sum({_max_bytes_sql(f'`{field.name}`', field.dataType)}), 0)"
        for field in df.schema
    )
    return "count(*)", f"array({', '.join(size_exprs)})"


def _max_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression for an upper bound on a value's size in Spark's row format."""
    match data_type:
        case StringType() | BinaryType():
            return f"16 + nvl(octet_length({expr}), 0)"
        case StructType():
            return " + ".join(
                [
                    "16",
                    *(
                        _max_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
                        for field in data_type
                    ),
                ]
            )
        case ArrayType(elementType=NumericType()):
            return f"24 + 9L * nvl(array_size({expr}), 0)"
        case ArrayType() | MapType():
            return f"48 + 9L * nvl(octet_length(to_json({expr})), 0)"
        case _:
            return "8"

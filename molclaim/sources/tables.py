"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molclaim.model import INPUT_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<table_name>.parquet``."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of ``table_name``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(path)

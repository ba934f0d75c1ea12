"""Read and write the four warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from molclaim.model import FIELD_NAMES, WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS, Warehouse
from molclaim.operators.molecules import INDEX_VERSION
from molclaim.runtime.session import create_empty_dataframe
from molclaim.sources.snapshots import SnapshotDraft, Snapshot, open_snapshot
from molclaim.sources.tables import read_table

# Searches read only the Claims partition. Sorting lets selective searches skip data using Parquet statistics.
_LAYOUTS = {
    "compounds": {"sort_by": ["structure_key"]},
    "mentions": {"partition_by": ["field_code"], "sort_by": ["compound_id"]},
}


def warehouse_from_snapshot(snapshot: Snapshot) -> Warehouse:
    """Return a snapshot's warehouse tables, or empty tables if nothing has been published."""
    spark = snapshot.folder.spark
    if snapshot.notes.get("index_version", INDEX_VERSION) != INDEX_VERSION:
        raise ValueError(
            f"{snapshot.folder.path} was indexed by another release; load the feed into a new folder"
        )
    tables = {
        name: (
            snapshot.table(name)
            if snapshot.version
            else create_empty_dataframe(spark, schema)
        )
        for name, schema in WAREHOUSE_SCHEMAS.items()
    }
    return Warehouse(
        **tables,
        path_counts=(
            snapshot.table("path_counts") if "path_counts" in snapshot else None
        ),
    )


def read_warehouse(spark: SparkSession, warehouse_dir: str) -> Warehouse:
    """Read the latest published warehouse. Its compounds table includes all search index columns."""
    snapshot = open_snapshot(spark, warehouse_dir)
    if not snapshot.version:
        raise FileNotFoundError(f"no warehouse has been published in {warehouse_dir}")
    return warehouse_from_snapshot(snapshot)


def read_stored_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Read a warehouse exported as plain tables. Its compounds table has SMILES but no search index columns."""
    table_names = (
        "stored_compounds",
        "stored_patents",
        "stored_mentions",
        "patent_fields",
    )
    return Warehouse(*(read_table(spark, data_dir, name) for name in table_names))


def build_field_table(spark: SparkSession) -> DataFrame:
    """Build the lookup table for the six patent sections."""
    values_sql = ", ".join(f"({code}L, '{name}')" for code, name in FIELD_NAMES.items())
    return spark.sql(f"VALUES {values_sql} AS fields(field_code, details)").coalesce(1)


def upsert_rows(draft: SnapshotDraft, table_name: str, df: DataFrame) -> None:
    """Upsert rows into a warehouse table using its declared schema and layout."""
    conformed_df = df.to(StructType.fromDDL(WAREHOUSE_SCHEMAS[table_name]))
    draft.notes["index_version"] = INDEX_VERSION
    draft.add(
        table_name,
        conformed_df,
        keys=WAREHOUSE_KEYS[table_name],
        **_LAYOUTS.get(table_name, {}),
    )

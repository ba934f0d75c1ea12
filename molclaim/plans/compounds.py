"""Queries on chemical structures: validity, salts, identity, fingerprints, scaffolds and cores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molclaim.operators import compounds
from molclaim.operators.molecules import (
    SIMILARITY_INDEX,
    compute_properties,
    parse_valid_molecules,
)
from molclaim.plans.common import resolve_output_folder, published, read_salts
from molclaim.runtime.scratch import materialize
from molclaim.sources.snapshots import publish_tables
from molclaim.sources.tables import read_table
from molclaim.sources.warehouse import read_stored_tables


def _read_distinct_smiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "mention_feed").select("smiles").dropna().distinct()
    )


def compound_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each distinct SMILES in the feed and report any error. Publishes ``valid`` and ``rejected``."""
    parsed = materialize(
        compute_properties(
            _read_distinct_smiles(spark, data_dir), "atom_count", "hydrogen_count"
        )
    )
    valid = parsed.where("error IS NULL")
    rejected = parsed.where("error IS NOT NULL")
    snapshot = publish_tables(
        spark, resolve_output_folder(spark, out_dir), valid=valid, rejected=rejected
    )
    return snapshot.table("valid").union(snapshot.table("rejected"))


def compound_desalt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip counter-ions and other salt-list fragments from each valid SMILES in the feed."""
    return compounds.desalt(
        _read_distinct_smiles(spark, data_dir), read_salts(spark, data_dir)
    )


def compound_aromatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each stored compound's bonds by type. Aromatic and Kekulé SMILES give the same counts."""
    return compounds.bond_type_counts(read_table(spark, data_dir, "stored_compounds"))


def compound_canonicalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a canonical key for each structure and the compound IDs that share it."""
    return compounds.group_structures(read_table(spark, data_dir, "stored_compounds"))


def stereoisomer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish the stereoisomers that an exact search treats as the same structure."""
    return compounds.group_isomers(read_table(spark, data_dir, "stored_compounds"))


def compound_fingerprint(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each stored compound's Morgan fingerprint. Publishes ``fingerprints`` for reuse in similarity search."""
    molecules = parse_valid_molecules(
        read_table(spark, data_dir, "stored_compounds"), *SIMILARITY_INDEX
    )
    fingerprints = published("fingerprints", molecules.drop("smiles"), out_dir)
    return fingerprints.selectExpr(
        "compound_id", "array_join(bits, ',') AS bits", "bit_count"
    )


def fingerprint_bit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fingerprint bit's selectivity and the number of atom environments that hash to it."""
    return compounds.bit_usage(read_table(spark, data_dir, "stored_compounds"))


def scaffold_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored compounds by scaffold, with claim frequency and recency for each."""
    return compounds.scaffolds(read_stored_tables(spark, data_dir))


def patent_common_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the core shared by most of each patent's claimed compounds as a substructure query."""
    return compounds.common_cores(read_stored_tables(spark, data_dir))

"""Structure analytics over tables of molecules: identity, bond types, fingerprint bits, scaffolds and cores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from molclaim.functions.chemistry.features import FINGERPRINT_BITS
from molclaim.functions.chemistry.molecule import AROMATIC
from molclaim.model import Warehouse, claims
from molclaim.operators.molecules import (
    Salts,
    compute_properties,
    parse_valid_molecules,
)
from molclaim.operators.skew import prepare_lookup, join_many_to_one
from molclaim.operators.substructure import filter_substructure_matches
from molclaim.runtime.scratch import materialize, materialize_with_metrics
from molclaim.runtime.sized import SizedTable

_BOND_TYPES = {"aromatic": AROMATIC, "single": 1, "double": 2, "triple": 3}


def desalt(df: DataFrame, salts: Salts) -> DataFrame:
    """Strip salts from each valid molecule and return its parent with ``removed`` and ``kept`` fragment counts.

    Every listed salt fragment is removed, even if nothing remains. Other fragments keep their charges.
    """
    with_properties = compute_properties(
        df, "fragments", "atom_count", "plain_smiles", salts=salts
    )
    return with_properties.where("error IS NULL").selectExpr(
        *df.columns,
        "salts_removed AS removed",
        "fragments AS kept",
        "atom_count",
        "fragments = 0 AS all_salt",
        "nullif(plain_smiles, '') AS parent_smiles",
    )


def bond_type_counts(compounds: DataFrame) -> DataFrame:
    """Count each valid compound's aromatic atoms and bonds by type, regardless of SMILES ring notation."""
    bonds_by_type = parse_valid_molecules(compounds, "bonds").selectExpr(
        "compound_id",
        *(
            f"filter(bonds, b -> b.bond_type = {code}) AS {name}"
            for name, code in _BOND_TYPES.items()
        ),
    )
    count_exprs = (f"size({name}) AS {name}_bonds" for name in _BOND_TYPES)
    return bonds_by_type.selectExpr(
        "compound_id",
        "size(array_union(aromatic.a, aromatic.b)) AS aromatic_atoms",
        *count_exprs,
    )


def group_structures(compounds: DataFrame) -> DataFrame:
    """Return each valid compound with its structure's minimum id, compound count and stereo-free SMILES."""
    keyed = materialize(
        parse_valid_molecules(compounds, "structure_key", "flat_smiles").drop("smiles")
    )
    structures = keyed.groupBy("structure_key").agg(
        expr("min(compound_id) AS structure_id"),
        expr("count(*) AS structure_size"),
        expr("min(flat_smiles) AS exact_key"),
    )
    return keyed.join(prepare_lookup(structures), "structure_key").select(
        "compound_id", *structures.columns[1:]
    )


def group_isomers(compounds: DataFrame) -> DataFrame:
    """Return each valid compound with the minimum ids of its stereoisomer and structure, and the isomer count."""
    keyed = materialize(
        parse_valid_molecules(compounds, "structure_key", "canonical_smiles").drop(
            "smiles"
        )
    )
    isomer_keys = ["structure_key", "canonical_smiles"]
    isomers = materialize(
        keyed.groupBy(*isomer_keys).agg(expr("min(compound_id) AS isomer_id"))
    )
    structures = isomers.groupBy("structure_key").agg(
        expr("min(isomer_id) AS structure_id"), expr("count(*) AS isomers")
    )
    joined = keyed.join(isomers, isomer_keys).join(
        prepare_lookup(structures), "structure_key"
    )
    return joined.selectExpr(
        "compound_id",
        "isomer_id",
        "structure_id",
        "isomers",
        "canonical_smiles AS isomeric_smiles",
    )


def with_duplicate_info(records: DataFrame) -> DataFrame:
    """Add the ``first_record_no`` of each record's structure in its run, and the number of ``runs`` containing it."""
    records = materialize(records)
    structure_run_keys = ["structure_key", "run_id"]
    first_records = materialize(
        records.groupBy(*structure_run_keys).agg(
            expr("min(record_no) AS first_record_no")
        )
    )
    run_counts = first_records.groupBy("structure_key").agg(expr("count(*) AS runs"))
    return records.join(first_records, structure_run_keys).join(
        prepare_lookup(run_counts), "structure_key"
    )


def bit_usage(compounds: DataFrame) -> DataFrame:
    """Count the compounds and colliding atom environments for each fingerprint bit, including unused bits."""
    fingerprints = parse_valid_molecules(compounds, "codes", "bits").select(
        "codes", "bits"
    )
    fingerprints, (total_compounds,) = materialize_with_metrics(
        fingerprints, "count(*)"
    )
    compound_counts = (
        fingerprints.selectExpr("explode(bits) AS bit_no")
        .groupBy("bit_no")
        .agg(expr("count(*) AS compounds"))
    )
    collisions = (
        fingerprints.selectExpr("explode(codes) AS code")
        .groupBy("code")
        .count()
        .groupBy(expr(f"code % {FINGERPRINT_BITS} AS bit_no"))
        .agg(
            expr("count(*) AS codes"),
            expr("min_by(code, struct(-count, code)) AS top_code"),
        )
    )
    all_bits = compounds.sparkSession.range(
        FINGERPRINT_BITS, numPartitions=1
    ).selectExpr("int(id) AS bit_no")
    usage = (
        all_bits.join(compound_counts, "bit_no", "left")
        .join(collisions, "bit_no", "left")
        .fillna(0, ["compounds", "codes"])
    )
    return usage.selectExpr(
        "bit_no",
        "compounds",
        f"try_divide(compounds, {total_compounds}) AS share",
        "codes",
        "top_code",
    )


def scaffolds(warehouse: Warehouse) -> DataFrame:
    """Return the compound count, claiming patent count and date range per scaffold (Bemis and Murcko 1996)."""
    parsed = parse_valid_molecules(
        warehouse.compounds.select("compound_id", "smiles"), "scaffold"
    )
    compound_scaffolds = SizedTable.write(
        parsed.where("scaffold IS NOT NULL").select("compound_id", "scaffold.*")
    )
    scaffold_stats = compound_scaffolds.rows.groupBy("key").agg(
        expr("min(compound_id) AS scaffold_id"),
        expr("min(atom_count) AS atom_count"),
        expr("count(*) AS compounds"),
    )
    keyed_claims = join_many_to_one(
        claims(warehouse.mentions),
        compound_scaffolds.select("compound_id", "key"),
        "compound_id",
    )
    claim_stats = (
        warehouse.with_tables(mentions=keyed_claims)
        .dated_mentions.groupBy("key")
        .agg(
            expr("count(DISTINCT patent_id) AS patents"),
            expr("min(pub_date) AS first_pub"),
            expr("max(pub_date) AS last_pub"),
        )
    )
    return (
        scaffold_stats.join(claim_stats, "key", "left")
        .fillna(0, ["patents"])
        .drop("key")
    )


def common_cores(warehouse: Warehouse) -> DataFrame:
    """Find each patent's largest core shared by more than half of its valid claimed compounds, if any.

    Candidate cores (single and linked ring systems, up to the full scaffold) are enumerated per compound
    and counted per patent, which avoids pairwise comparisons. ``core_smiles`` can be used directly as a
    substructure query; ``covered`` is the number of the patent's ``compounds`` that match it.
    """
    claimed = claims(warehouse.mentions).select("patent_id", "compound_id")
    compounds = warehouse.compounds.join(
        claimed.select("compound_id").distinct(), "compound_id"
    )
    compounds = SizedTable.write(
        parse_valid_molecules(compounds.select("compound_id", "smiles"), "cores")
    )
    claimed = join_many_to_one(claimed, compounds, "compound_id")
    compound_counts = prepare_lookup(
        claimed.groupBy("patent_id").agg(expr("count(*) AS compounds"))
    )
    best_cores = SizedTable.write(
        claimed.selectExpr("patent_id", "inline(cores)")
        .groupBy("patent_id", "core_smiles", "core_atoms")
        .agg(expr("count(*) AS votes"))
        .join(compound_counts, "patent_id")
        .where("2 * votes > compounds")
        .groupBy("patent_id", "compounds")
        .agg(expr("max(struct(core_atoms, votes, core_smiles)) AS best"))
        .select("patent_id", "compounds", "best.*")
    )
    # A compound may contain a core that was not enumerated for it, e.g. as part of a larger ring system.
    candidates = claimed.join(
        best_cores.select("patent_id", pattern="core_smiles").for_join(), "patent_id"
    )
    candidates = candidates.where("NOT array_contains(cores.core_smiles, pattern)")
    matches = filter_substructure_matches(
        candidates.select("compound_id", "smiles", "pattern").distinct(),
        best_cores.count,
    )
    extra_match_counts = (
        candidates.join(matches, ["compound_id", "pattern"], "left_semi")
        .groupBy("patent_id")
        .count()
    )
    return best_cores.rows.join(extra_match_counts, "patent_id", "left").selectExpr(
        "patent_id",
        "core_smiles",
        "core_atoms",
        "compounds",
        "votes + nvl(count, 0) AS covered",
        "covered / compounds AS share",
    )

"""Parse molecule strings into DataFrame columns: structure keys, fingerprints, screens and counts.

Python parses each string into a graph and computes the properties that need graph traversal. Fingerprints and screens,
which every stored compound needs, are vectorized over a batch. Valence checks, counts and the unfolded Morgan
codes are Spark expressions on the parser output, and salts are identified with a join.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nvl, regexp_count
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from molclaim.functions import morgan
from molclaim.functions.chemistry.canonical import shape_key, structure_key
from molclaim.functions.chemistry.features import MoleculeBatch
from molclaim.functions.chemistry.molecule import MAX_VALENCE, Molecule, MoleculeError
from molclaim.functions.chemistry.sdf_reader import read_sdf_record
from molclaim.functions.chemistry.smiles_reader import read_smiles
from molclaim.functions.chemistry.smiles_writer import write_smiles
from molclaim.functions.chemistry.subgraphs import cores, framework
from molclaim.functions.text import WHITE_SPACE, first_token
from molclaim.operators.skew import prepare_lookup
from molclaim.runtime.scratch import materialize
from molclaim.runtime.session import default_partition_count
from molclaim.runtime.shipping import ship_package

# Fragments to strip: a DataFrame with a ``smiles`` column, or a short list of SMILES strings.
Salts = DataFrame | Sequence[str]

# Default counter-ions, solvents and acids to strip during a load.
COMMON_SALTS = """
    Cl Br I [Li+] [Na+] [K+] [Ca+2] [Mg+2] O N
    O[N+](=O)[O-] OP(=O)(O)O F[P-](F)(F)(F)(F)F OS(=O)(=O)O CS(=O)(=O)O Cc1ccc(cc1)S(=O)(=O)O
    CC(=O)O OC(=O)C(F)(F)F OC(=O)C=CC(=O)O OC(=O)C(=O)O OC(=O)C(O)C(O)C(=O)O C1CCCCC1NC1CCCCC1
""".split()
_MOLECULES_PER_BATCH = 256
_ATOMS_PER_BATCH = 10_000
_FIRST_TOKEN = re.compile(f"[{WHITE_SPACE}]*([^{WHITE_SPACE}]*)")


def _valences(molecule: Molecule) -> list[tuple[int, int, int]]:
    return [
        (element, charge, valence)
        for (element, charge, _), valence in molecule.valences
    ]


def _typed_bonds(molecule: Molecule) -> list[tuple[int, int, int]]:
    return [
        (a, b, bond_type)
        for a, types in enumerate(molecule.bond_types)
        for b, bond_type in types.items()
        if a < b
    ]


def _atom_composition_hash(molecule: Molecule) -> int:
    """Return a cheap hash of atom types and counts. Equal structures hash equally, and collisions are uncommon."""
    return sum(
        map(hash, zip(molecule.atoms, molecule.hydrogens, map(len, molecule.bonds)))
    ) % (1 << 63)


def _scaffold(molecule: Molecule) -> tuple[str, int] | None:
    atoms = framework(molecule)
    return (shape_key(molecule, atoms), len(atoms)) if atoms else None


def _cores(molecule: Molecule) -> list[tuple[str, int]]:
    return sorted(
        {
            (write_smiles(core, keep_bonds=True), len(core.atoms))
            for core in cores(molecule)
        }
    )


def _fragments(molecule: Molecule) -> list[tuple[str, str]]:
    return [
        (
            shape_key(molecule, atoms),
            write_smiles(molecule.part(atoms), keep_bonds=True),
        )
        for atoms in molecule.fragments
    ]


# Each property's Spark type and compute function, which takes either one molecule or a whole batch.
_MOLECULE_PROPERTIES: dict[str, tuple[str, Callable[[Molecule], object]]] = {
    "valences": ("array<struct<element: int, charge: int, valence: int>>", _valences),
    "hydrogens": ("array<int>", lambda m: m.hydrogens),
    "fragment_sizes": ("array<int>", lambda m: list(map(len, m.fragments))),
    "pieces": ("array<struct<shape: string, piece_smiles: string>>", _fragments),
    "bonds": ("array<struct<a: int, b: int, bond_type: int>>", _typed_bonds),
    "atom_census": ("bigint", _atom_composition_hash),
    "structure_key": ("string", structure_key),
    # Canonical SMILES: determined by the isomer alone or, without stereo, by the structure alone.
    "canonical_smiles": ("string", write_smiles),
    "kekule_smiles": ("string", lambda m: write_smiles(m, kekule=True)),
    "flat_smiles": ("string", lambda m: write_smiles(m, stereo=False)),
    # Canonical SMILES for compounds and substructure queries. Matching requires every bond type to be preserved.
    "stored_smiles": ("string", lambda m: write_smiles(m, keep_bonds=True)),
    "pattern": ("string", lambda m: write_smiles(m, stereo=False, keep_bonds=True)),
    "scaffold": ("struct<key: string, atom_count: int>", _scaffold),
    "cores": ("array<struct<core_smiles: string, core_atoms: int>>", _cores),
}
_BATCH_PROPERTIES: dict[str, tuple[str, Callable[[MoleculeBatch], pa.Array]]] = {
    "atoms": (morgan.ATOMS, MoleculeBatch.as_atoms),
    # The Morgan fingerprint, as a list of set bits and packed into 64-bit words.
    "bits": ("array<smallint>", lambda b: b.as_lists(b.fingerprint_bits, np.int16)),
    "fingerprint": ("array<bigint>", lambda b: b.as_words(b.fingerprint_bits)),
    # The paths used as join keys, and all paths folded into 64-bit words.
    "paths": ("array<int>", lambda b: b.as_lists(b.indexed_paths, np.int32)),
    "screen": ("array<bigint>", lambda b: b.as_words(b.paths)),
}
# Properties derived in Spark SQL. Each depends on a property above or on an earlier entry here.
_DERIVED_PROPERTIES = {
    "atom_count": ("hydrogens", "size(hydrogens)"),
    "hydrogen_count": (
        "hydrogens",
        "aggregate(hydrogens, 0, (total, carried) -> total + carried)",
    ),
    "fragments": ("fragment_sizes", "size(fragment_sizes)"),
    **morgan.STEPS,
    "bit_count": ("bits", "size(bits)"),
}
# A charged atom uses the valence limit of its isoelectronic element.
_VALENCE_LIMITS = ", ".join(
    f"{element}, {limit}" for element, limit in MAX_VALENCE.items()
)
_EXCEEDS_MAX_VALENCE = f"exists(valences, atom -> atom.valence > map({_VALENCE_LIMITS})[atom.element - atom.charge])"

# The properties compared by each search mode.
EXACT_INDEX = ("structure_key",)
SIMILARITY_INDEX = ("bit_count", "bits", "fingerprint")
SUBSTRUCTURE_INDEX = ("paths", "screen")
SUBSTRUCTURE_QUERY = ("pattern", *SUBSTRUCTURE_INDEX)
SEARCH_INDEX = (*EXACT_INDEX, *SIMILARITY_INDEX, *SUBSTRUCTURE_INDEX)
# Bump this when the computed SEARCH_INDEX values change, or stored values will silently fail to match new ones.
INDEX_VERSION = 3


def molecule_of(text: str | None) -> Molecule:
    """Parse the first token of ``text`` as SMILES, ignoring any trailing name or comment."""
    return read_smiles(_FIRST_TOKEN.match(text or "")[1])


def compute_properties(
    df: DataFrame, *properties: str, salts: Salts | None = None
) -> DataFrame:
    """Parse the ``smiles`` column and add ``error`` and the requested molecule properties.

    ``error`` is 'syntax', 'aromaticity', 'valence' or null, and the properties are null on rows with an error.
    If ``salts`` is given, properties are computed after ``strip_salts``, whose columns are also added.
    Rows are repartitioned round-robin, so a very frequent SMILES does not cause skew.
    """
    if salts is None:
        return _compute_properties(df, "smiles", molecule_of, properties, "valence")

    def read_parent(text: str | None) -> Molecule:
        return Molecule([], [], []) if text == "" else molecule_of(text)

    parent_properties = [name for name in properties if name != "plain_smiles"]
    return _compute_properties(
        strip_salts(df, salts),
        "plain_smiles",
        read_parent,
        parent_properties,
        "valence",
    )


def compute_sdf_properties(df: DataFrame, *properties: str) -> DataFrame:
    """Like ``compute_properties``, for the SDF ``record`` column. ``error`` is 'format', 'empty', 'chemistry' or null."""
    return _compute_properties(
        df,
        "record",
        lambda record: read_sdf_record(record.split("\n")),
        properties,
        "chemistry",
    )


def parse_valid_molecules(df: DataFrame, *properties: str) -> DataFrame:
    """Compute the requested properties and drop rows with an invalid molecule."""
    return compute_properties(df, *properties).where("error IS NULL").drop("error")


def ensure_properties(compounds: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Compute missing properties and materialize the valid rows. Return the input unchanged if none are missing."""
    missing = [name for name in properties if name not in compounds.columns]
    return (
        materialize(parse_valid_molecules(compounds, *missing))
        if missing
        else compounds
    )


def salts_to_dataframe(spark: SparkSession, salts: Salts) -> DataFrame:
    """Return ``salts`` as a DataFrame, converting from a list of SMILES if needed."""
    if isinstance(salts, DataFrame):
        return salts
    return spark.sql(
        "SELECT explode(split(:texts, ' ')) AS smiles", {"texts": " ".join(salts)}
    )


def strip_salts(df: DataFrame, salts: Salts) -> DataFrame:
    """Add ``plain_smiles``, the molecule with salt fragments removed, and their count as ``salts_removed``.

    A fragment is removed if its elements, bonds and bond types match an entire valid salt. ``plain_smiles`` is empty
    if no fragments remain. If none are removed or the molecule is invalid, it is the first token of the input.
    """
    salts = salts_to_dataframe(df.sparkSession, salts)
    parsed_salts = parse_valid_molecules(salts.select("smiles"), "pieces").where(
        "size(pieces) = 1"
    )
    salt_shapes = parsed_salts.selectExpr(
        "get(pieces, 0).shape AS shape", "true AS is_salt"
    ).distinct()

    # Most SMILES can skip parsing: they have a single fragment and more atoms than any salt's SMILES has letters.
    max_salt_atoms = salts.selectExpr("max(regexp_count(smiles, '[A-Za-z]'))").scalar()
    min_atoms = regexp_count(
        first_token("smiles"), lit(r"\[[0-9]*[A-GI-Za-z][^\]]*|[CNOScnos]")
    )
    candidates = (
        df.select("smiles")
        .where(col("smiles").contains(".") | (min_atoms <= max_salt_atoms))
        .distinct()
    )
    parents = (
        parse_valid_molecules(candidates, "pieces")
        .selectExpr("smiles", "inline(pieces)")
        .join(salt_shapes, "shape", "left")
        .groupBy("smiles")
        .agg(
            expr("int(count(is_salt)) AS salts_removed"),
            expr(
                "array_join(sort_array(collect_list(if(is_salt, NULL, piece_smiles))), '.') AS plain_smiles"
            ),
        )
        .where("salts_removed > 0")
    )
    return df.join(prepare_lookup(parents), "smiles", "left").select(
        *df.columns,
        expr("nvl(salts_removed, 0) AS salts_removed"),
        nvl("plain_smiles", first_token("smiles")).alias("plain_smiles"),
    )


def _compute_properties(
    df: DataFrame,
    column: str,
    read: Callable[[str], Molecule],
    properties: Sequence[str],
    valence_error: str,
) -> DataFrame:
    required = ["valences", *properties]
    for name in required:
        required += _DERIVED_PROPERTIES.get(name, ())[:1]
    parsed = _parse_molecules(
        df,
        column,
        read,
        [name for name in dict.fromkeys(required) if name not in _DERIVED_PROPERTIES],
    )
    derived_exprs = (
        f"{sql} AS {name}"
        for name, (_, sql) in _DERIVED_PROPERTIES.items()
        if name in required
    )
    error_expr = f"coalesce(unreadable, if({_EXCEEDS_MAX_VALENCE}, '{valence_error}', NULL)) AS error"
    validated = parsed.selectExpr("*", error_expr, *derived_exprs)
    return validated.selectExpr(
        *df.columns,
        "error",
        *(f"nvl2(error, NULL, {name}) AS {name}" for name in properties),
    )


def _parse_molecules(
    df: DataFrame,
    column: str,
    read: Callable[[str], Molecule],
    properties: Sequence[str],
) -> DataFrame:
    """Parse ``column`` and add the molecular graph properties, recording any parse error in ``unreadable``."""
    spark = df.sparkSession
    ship_package(spark)
    field_ddls = (
        f"{name} {(_MOLECULE_PROPERTIES | _BATCH_PROPERTIES)[name][0]}"
        for name in properties
    )
    added_schema = StructType.fromDDL(", ".join(["unreadable string", *field_ddls]))
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in added_schema}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _parse_batch(batch, column, read, arrow_types)

    repartitioned = df.repartition(default_partition_count(spark))
    return repartitioned.mapInArrow(
        parse_batches, StructType(df.schema.fields + added_schema.fields)
    )


def _parse_batch(
    batch: pa.RecordBatch,
    column: str,
    read: Callable[[str], Molecule],
    types: dict[str, pa.DataType],
) -> Iterator[pa.RecordBatch]:
    """Parse each distinct string once. Yield small batches, since the properties are much larger than the input."""
    texts = batch[column].dictionary_encode(null_encoding="encode")
    row_order = np.argsort(texts.indices.to_numpy(), kind="stable")
    dict_indices = texts.indices.to_numpy()[row_order]
    offset = 0
    while offset < len(texts.dictionary):
        parsed = _parse_texts(
            texts.dictionary.slice(offset, _MOLECULES_PER_BATCH).to_pylist(),
            read,
            types,
        )
        begin, end = np.searchsorted(dict_indices, [offset, offset + len(parsed)])
        for chunk_start in range(begin, end, 2 * _MOLECULES_PER_BATCH):
            chunk = slice(chunk_start, min(chunk_start + 2 * _MOLECULES_PER_BATCH, end))
            columns = (
                batch.take(row_order[chunk]).columns
                + parsed.take(dict_indices[chunk] - offset).columns
            )
            yield pa.record_batch(columns, batch.column_names + parsed.column_names)
        offset += len(parsed)


@contextmanager
def _garbage_collection_paused() -> Iterator[None]:
    """Pause GC. Molecules are many small containers with no reference cycles; scanning them takes a third of runtime."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


@_garbage_collection_paused()
def _parse_texts(
    texts: list[str], read: Callable[[str], Molecule], types: dict[str, pa.DataType]
) -> pa.RecordBatch:
    """Parse each string into a row with the columns in ``types``, stopping once ``_ATOMS_PER_BATCH`` is reached."""
    property_funcs = {
        name: _MOLECULE_PROPERTIES[name][1]
        for name in types
        if name in _MOLECULE_PROPERTIES
    }
    molecules, records, atom_count = [], [], 0
    for text in texts:
        try:
            molecule = read(text)
        except MoleculeError as error:
            records.append({"unreadable": str(error)})
            continue
        values = {name: compute(molecule) for name, compute in property_funcs.items()}
        records.append(values | {"position": len(molecules)})
        molecules.append(molecule)
        atom_count += len(molecule.atoms)
        if atom_count >= _ATOMS_PER_BATCH:
            break

    def build_column(name: str, arrow_type: pa.DataType) -> pa.Array:
        return pa.array([record.get(name) for record in records], arrow_type)

    batch = MoleculeBatch(molecules if _BATCH_PROPERTIES.keys() & types.keys() else [])
    positions = build_column("position", pa.int32())
    return pa.record_batch(
        {
            name: (
                _BATCH_PROPERTIES[name][1](batch).take(positions)
                if name in _BATCH_PROPERTIES
                else build_column(name, arrow_type)
            )
            for name, arrow_type in types.items()
        }
    )

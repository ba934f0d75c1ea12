"""Tests for molecule parsing and properties, using known cases and randomized graphs."""

import random
import time
from itertools import batched

import pyarrow as pa
import pytest

from molclaim.functions import morgan
from molclaim.functions.chemistry.features import MoleculeBatch
from molclaim.functions.chemistry.smiles_writer import write_smiles
from molclaim.operators.molecules import (
    COMMON_SALTS,
    compute_properties,
    compute_sdf_properties,
    molecule_of,
    strip_salts,
)
from tests.odd_tables import ANALOGUES, SMALL_SMILES
from tests.support import create_dataframe, table_to_rows, build_v3000_molblock

# Highly symmetric graphs, and graphs with non-equivalent atoms that have identical local environments.
CAGE_SMILES = [
    "C12C3C4C1C5C2C3C45",
    "C12C3C1C4C5C2C3C45",
    "C1CCC2CCCCC2C1",
    "C1CCC(C1)C1CCCC1",
    "C12C3C1C1C4C2C2C4C2C2C1C32",
    "C(c1ccccc1)(c1ccccc1)(c1ccccc1)c1ccccc1",
    "O[C@H]1[C@H](O)[C@@H](O)[C@H](O)[C@@H](O)[C@@H]1O",
    "C[C@H]1CC[C@@H](C)CC1",
    "C[C@H]1CC[C@H](C)CC1",
    "C/C=C/C=C\\C=C/C",
]


def bits(spark, molecules):
    atoms_df = spark.createDataFrame(
        pa.table({"atoms": MoleculeBatch(molecules).as_atoms()})
    )
    codes_df = atoms_df.selectExpr(
        *(f"{sql} AS {name}" for name, (_, sql) in morgan.STEPS.items())
    )
    return [
        sorted({code % 1024 for code in codes})
        for (codes,) in table_to_rows(codes_df.select("codes"))
    ]


def paths(molecule):
    return set(MoleculeBatch([molecule]).paths[1].tolist())


def permute_atoms(molecule, seed):
    return molecule.part(
        random.Random(seed).sample(range(len(molecule.atoms)), len(molecule.atoms))
    )


@pytest.mark.parametrize(
    "error, texts",
    {
        "syntax": [
            "",
            " ",
            "C1CC",
            "C(",
            "C)",
            "C()C",
            "C==C",
            "C.",
            "C*",
            "[Xx]",
            "[C",
            "C11",
            "C=1CC#1",
            "n/a",
        ],
        "aromaticity": ["cc", "c1cccc1", "c1ccnc1", "Cc"],
        "valence": [
            "C(C)(C)(C)(C)C",
            "O=O=O",
            "CN(=O)=O",
            "F(C)C",
            "[CH5]",
            "[OH3]",
            "C[H]C",
            "[NH5+]",
        ],
    }.items(),
)
def test_rejects_invalid_smiles_with_error_reason(spark, error, texts):
    properties = (
        "structure_key",
        "canonical_smiles",
        "kekule_smiles",
        "pieces",
        "cores",
        "fingerprint",
        "paths",
    )
    properties_df = compute_properties(
        create_dataframe(spark, [(smiles,) for smiles in texts], "smiles string"),
        *properties,
    )
    assert sorted(table_to_rows(properties_df)) == [
        (smiles, error, *[None] * len(properties)) for smiles in sorted(texts)
    ]


@pytest.mark.parametrize(
    "text, atoms, hydrogens",
    [
        ("CCO ethanol", 3, 6),
        ("[H]OC", 2, 4),
        ("[2H]OC", 3, 3),
        ("[H][H]", 2, 0),
        ("[NH4+]", 1, 4),
        ("o1cccc1", 5, 4),
    ],
)
def test_atom_and_hydrogen_counts(text, atoms, hydrogens):
    molecule = molecule_of(text)
    assert (len(molecule.atoms), sum(molecule.hydrogens)) == (atoms, hydrogens)


def test_fingerprint_of_ethanol(spark):
    ethanol = compute_properties(
        create_dataframe(spark, [("CCO",)], "smiles string"),
        "bits",
        "bit_count",
        "fingerprint",
    ).first()
    assert (
        ethanol.bits
        == bits(spark, [molecule_of("CCO")])[0]
        == [33, 80, 222, 294, 386, 807]
    )
    assert [
        bit for bit in range(1024) if ethanol.fingerprint[bit // 64] >> bit % 64 & 1
    ] == ethanol.bits
    assert ethanol.bit_count == 6


def test_fingerprint_is_invariant_to_atom_order(spark):
    smiles_list = CAGE_SMILES + SMALL_SMILES + ANALOGUES[::5]
    variants = []
    for molecule in map(molecule_of, smiles_list):
        variants += [
            molecule,
            molecule_of(write_smiles(molecule)),
            *(permute_atoms(molecule, seed) for seed in range(8)),
        ]
    for smiles, (original_bits, *variant_bits) in zip(
        smiles_list, batched(bits(spark, variants), 10), strict=True
    ):
        assert variant_bits == [original_bits] * 9, smiles


def test_shifted_double_bonds_differ_only_with_keep_bonds():
    original = molecule_of("CC1=C(C)C=CC=CC=C1")
    shifted = molecule_of("CC1=CC=CC=CC=C1C")
    assert write_smiles(original) == write_smiles(shifted)
    assert write_smiles(original, keep_bonds=True) != write_smiles(
        shifted, keep_bonds=True
    )


def test_drops_chiral_tag_on_non_stereocenter():
    assert write_smiles(molecule_of("C[C@H](C)O")) == write_smiles(
        molecule_of("CC(C)O")
    )


def test_desalting(spark):
    parents = {
        "CCN.Cl": "CCN",
        "[Na+].[Cl-]": "",
        "CCCl": "CCCl",
        "C.O.C": "C.C",
        "[K+].C[O-]": "C[O-]",
    }
    parents |= {
        "N(C1CCCCC1)C1CCCCC1": "",
        "[H]C([H])([H])C(=O)O[H] acetic acid": "",
        "C(C)(C)(C)(C)C.O": None,
    }
    desalted_df = strip_salts(
        create_dataframe(spark, [(smiles,) for smiles in parents], "smiles string"),
        COMMON_SALTS,
    )
    expected = {
        smiles: smiles if parent is None else parent
        for smiles, parent in parents.items()
    }
    assert dict(table_to_rows(desalted_df, "smiles", "plain_smiles")) == expected


def test_desalting_supports_large_salt_table(spark):
    salts_df = spark.range(120_000).selectExpr("if(id = 119999, 'Br', 'Cl') AS smiles")
    assert table_to_rows(
        strip_salts(create_dataframe(spark, [("Br.CN",)], "smiles string"), salts_df)
    ) == [("Br.CN", 1, "CN")]


def test_out_of_range_value_invalidates_only_its_record(spark):
    # Three synthetic corrupt records and one valid record.
    atom_properties = [
        f"CHG={10**10}",
        f"CHG={-(2**31) + 1}",
        f"MASS={10**19}",
        "MASS=13",
    ]
    records_df = create_dataframe(
        spark,
        [
            (n, build_v3000_molblock("", [f"C {prop}"], []))
            for n, prop in enumerate(atom_properties)
        ],
        "n int, record string",
    )
    actual = sorted(
        table_to_rows(
            compute_sdf_properties(records_df, "bit_count"), "n", "error", "bit_count"
        )
    )
    assert actual == [
        (0, "format", None),
        (1, "format", None),
        (2, "format", None),
        (3, None, 1),
    ]

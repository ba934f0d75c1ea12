"""Tests for batch sizes in molecule parsing tasks and the data they return to Spark."""

import pyarrow as pa

from molclaim.operators.molecules import (
    SIMILARITY_INDEX,
    _parse_batch,
    compute_properties,
    molecule_of,
)
from tests.support import create_dataframe, table_to_rows
from tests.test_scaling import as_fingerprint, get_query_plan


def test_yields_bounded_batches_and_parses_each_distinct_smiles_once():
    smiles_list = [f"[{n}C]" if n % 2 else "O" for n in range(3000)] + [None]
    input_batch = pa.record_batch(
        {"id": range(len(smiles_list)), "smiles": smiles_list}
    )
    parsed_smiles = []

    def parse_and_record(smiles):
        parsed_smiles.append(smiles)
        return molecule_of(smiles)

    batches = _parse_batch(
        input_batch,
        "smiles",
        parse_and_record,
        {"unreadable": pa.string(), "canonical_smiles": pa.string()},
    )
    first_batch = next(batches)
    assert len(parsed_smiles) <= 256
    batches = [first_batch, *batches]
    assert max(map(len, batches)) <= 512
    assert len(parsed_smiles) == len(set(smiles_list))
    assert (
        pa.concat_batches(batches).sort_by("id")["canonical_smiles"].to_pylist()
        == smiles_list
    )


def test_parses_large_molecules_in_smaller_batches():
    smiles_list = [
        f"[{n}OH]" + "C" * (500 + n) if n % 10 else "C1C" for n in range(100)
    ] * 2
    input_batch = pa.record_batch(
        {"id": range(len(smiles_list)), "smiles": smiles_list}
    )
    output_types = {"unreadable": pa.string(), "fragment_sizes": pa.list_(pa.int32())}
    batches = list(_parse_batch(input_batch, "smiles", molecule_of, output_types))
    assert max(len(batch["smiles"].unique()) for batch in batches) <= 21
    fragment_sizes = (
        pa.concat_batches(batches).sort_by("id")["fragment_sizes"].to_pylist()
    )
    assert fragment_sizes == [[501 + n] if n % 10 else None for n in range(100)] * 2


def test_fingerprints_match_folded_codes_and_plan_omits_atoms(spark, capsys):
    smiles_list = [
        "C",
        "CC",
        "C1CC1",
        "[Na+].[O-]c1ccccc1",
        "[13CH3]N(C)C(=N)N",
        "C12C3C4C1C5C2C3C45",
        "FS(F)(F)(F)(F)F",
    ]
    df = create_dataframe(spark, [(smiles,) for smiles in smiles_list], "smiles string")
    for codes, *actual in table_to_rows(
        compute_properties(df, "codes", *SIMILARITY_INDEX), "codes", *SIMILARITY_INDEX
    ):
        assert tuple(actual) == as_fingerprint({code % 1024 for code in codes})
    assert "atoms" not in get_query_plan(
        compute_properties(df, *SIMILARITY_INDEX), capsys
    )

"""Build a molecule from a parsed graph by kekulizing aromatic bonds and computing implicit hydrogen counts."""

from __future__ import annotations

from collections.abc import Iterable
from operator import add

from molclaim.functions.chemistry.canonical import typed_ranks
from molclaim.functions.chemistry.molecule import (
    AROMATIC,
    HYDROGEN,
    Atom,
    Molecule,
    MoleculeError,
    StereoMark,
    free_valence,
    pair_up,
)

_PLAIN_HYDROGEN = (HYDROGEN, 0, 0)


def assemble_molecule(
    atoms: list[Atom],
    hydrogens: list[int | None],
    bonds: list[dict[int, int]],
    aromatic: dict[int, list[int]],
    stereo_marks: Iterable[StereoMark] = (),
) -> Molecule:
    """Build a kekulized molecule from parsed atoms and bonds.

    ``hydrogens`` is None where the count is implicit. ``aromatic`` maps each atom marked aromatic in the input
    to the neighbours it has an aromatic bond to; ``bonds`` stores those as single bonds.
    """
    molecule = Molecule(atoms, hydrogens, bonds, stereo_marks)
    rings = molecule.rings
    order_sums = molecule.bond_orders()
    if not aromatic.keys() <= rings.keys():
        raise MoleculeError("aromaticity")
    unsaturated = {
        a
        for a in aromatic
        if free_valence(atoms[a], order_sums[a] + (hydrogens[a] or 0), True)
    }
    candidate_bonds = {
        a: [b for b in aromatic[a] if b in unsaturated and b in rings[a]]
        for a in sorted(unsaturated)
    }
    if not _assign_double_bonds(bonds, candidate_bonds, candidate_bonds):
        raise MoleculeError("aromaticity")
    for a in unsaturated:
        order_sums[a] += 1
    molecule.hydrogens = [
        free_valence(a, order) if h is None else h
        for a, h, order in zip(atoms, hydrogens, order_sums)
    ]
    valences = set(zip(atoms, map(add, order_sums, molecule.hydrogens)))
    if _PLAIN_HYDROGEN in atoms:
        heavy_atoms = (a for a, atom in enumerate(atoms) if atom[0] != HYDROGEN)
        removable_hydrogens = {
            b for a in heavy_atoms for b in bonds[a] if atoms[b] == _PLAIN_HYDROGEN
        }
        new_index = {
            a: i
            for i, a in enumerate(
                a for a in range(len(atoms)) if a not in removable_hydrogens
            )
        }
        molecule = molecule.part(new_index)
        candidate_bonds = {
            new_index[a]: [new_index[b] for b in nbrs]
            for a, nbrs in candidate_bonds.items()
        }
    molecule = _canonicalize_kekule_form(molecule, candidate_bonds)
    molecule.valences = valences
    return molecule


def _assign_double_bonds(
    bonds: list[dict[int, int]], candidate_bonds: dict, allowed_bonds: dict
) -> bool:
    """Assign double bonds in place by matching on ``allowed_bonds``; return whether every candidate atom got one."""
    matching = pair_up(allowed_bonds)
    for a, nbrs in candidate_bonds.items():
        for b in nbrs:
            bonds[a][b] = 1 + (matching.get(a) == b)
    return len(matching) == len(candidate_bonds)


def _canonicalize_kekule_form(
    molecule: Molecule, candidate_bonds: dict[int, list[int]]
) -> Molecule:
    """Make the Kekule form independent of atom order wherever it affects the bond types.

    This matters when a bond is marked aromatic in the input but is not perceived as aromatic.
    """
    bond_types = molecule.bond_types if candidate_bonds else []
    if not [
        b
        for a, nbrs in candidate_bonds.items()
        for b in nbrs
        if bond_types[a][b] != AROMATIC
    ]:
        return molecule
    aromatic_bonds = {
        a: [b for b in nbrs if bond_types[a][b] == AROMATIC]
        for a, nbrs in candidate_bonds.items()
    }
    if not _assign_double_bonds(molecule.bonds, candidate_bonds, aromatic_bonds):
        types = [
            row | dict.fromkeys(candidate_bonds.get(a, ()), AROMATIC)
            for a, row in enumerate(molecule.bond_types)
        ]
        rank = typed_ranks(molecule, types).get
        ranked_bonds = {
            a: sorted(candidate_bonds[a], key=rank)
            for a in sorted(candidate_bonds, key=rank)
        }
        _assign_double_bonds(molecule.bonds, candidate_bonds, ranked_bonds)
    return Molecule(molecule.atoms, molecule.hydrogens, molecule.bonds, molecule.marks)

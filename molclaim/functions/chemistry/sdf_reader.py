"""Parse an SDF record into a molecule. Coordinates, stereochemistry and data items are ignored."""

from __future__ import annotations

from dataclasses import dataclass

from molclaim.functions.chemistry.assembly import assemble_molecule
from molclaim.functions.chemistry.molecule import (
    ATOMIC_NUMBER,
    HYDROGEN,
    Atom,
    Molecule,
    MoleculeError,
)

# SDF codes: the charge column of V2000 atom lines, hydrogen isotope symbols, and the aromatic bond type.
_V2000_CHARGE = {1: 3, 2: 2, 3: 1, 5: -1, 6: -2, 7: -3}
_HYDROGEN_ISOTOPE = {"D": 2, "T": 3}
_AROMATIC_BOND = 4
_MOST_CHARGE, _MOST_MASS = (
    99,
    999_999_999,
)  # The largest values the SMILES parser accepts.


@dataclass
class _AtomLine:
    symbol: str
    charge: int = 0
    isotope: int = 0

    def atom(self) -> Atom:
        if self.symbol in _HYDROGEN_ISOTOPE:
            return HYDROGEN, self.charge, _HYDROGEN_ISOTOPE[self.symbol]
        return ATOMIC_NUMBER[self.symbol], self.charge, self.isotope


# Atoms keyed by their id in the file, and bonds as (first atom id, second atom id, bond type).
_ConnectionTable = tuple[dict[int, _AtomLine], list[tuple[int, int, int]]]


def read_sdf_record(lines: list[str]) -> Molecule:
    """Read a V2000 or V3000 record. Raises ``MoleculeError`` with 'format', 'empty' or 'chemistry'."""
    try:
        atom_lines, bond_lines = _table(lines)
        bonds, aromatic = _build_adjacency(atom_lines, bond_lines)
    except (ValueError, LookupError):
        raise MoleculeError("format") from None
    if any(
        abs(line.charge) > _MOST_CHARGE or abs(line.isotope) > _MOST_MASS
        for line in atom_lines.values()
    ):
        raise MoleculeError("format")
    if not atom_lines:
        raise MoleculeError("empty")
    try:
        return assemble_molecule(
            [line.atom() for line in atom_lines.values()],
            [None] * len(atom_lines),
            bonds,
            aromatic,
        )
    except (KeyError, MoleculeError):
        raise MoleculeError("chemistry") from None


def _build_adjacency(
    atom_lines: dict[int, _AtomLine], bond_lines: list[tuple[int, int, int]]
) -> tuple[list, dict]:
    """Build the ``bonds`` and ``aromatic`` adjacency lists for ``assemble_molecule``."""
    index_by_id = {atom_id: a for a, atom_id in enumerate(atom_lines)}
    bonds, aromatic = [{} for _ in atom_lines], {}
    for first_id, second_id, bond_type in bond_lines:
        a, b = index_by_id[first_id], index_by_id[second_id]
        if a == b or b in bonds[a] or not 1 <= bond_type <= _AROMATIC_BOND:
            raise ValueError("unreadable bond")
        bonds[a][b] = bonds[b][a] = 1 if bond_type == _AROMATIC_BOND else bond_type
        if bond_type == _AROMATIC_BOND:
            aromatic.setdefault(a, []).append(b)
            aromatic.setdefault(b, []).append(a)
    return bonds, aromatic


def _table(lines: list[str]) -> _ConnectionTable:
    """Parse the connection table up to its end marker, using the version in the counts line (line 4)."""
    lines = [line.rstrip() for line in lines]
    counts_line = lines[3]
    body = lines[4 : lines.index("M  END", 4)]
    if counts_line.endswith("V2000"):
        return _parse_v2000_table(counts_line, body)
    if counts_line.endswith("V3000"):
        return _parse_v3000_table(body)
    raise ValueError("unknown version")


def _parse_v2000_table(counts_line: str, lines: list[str]) -> _ConnectionTable:
    """Parse fixed-width atom and bond lines, then properties. Any CHG property overrides the whole charge column."""
    atom_count = int(counts_line[:3])
    bond_count = int(counts_line[3:6])
    atoms = {
        atom_id: _AtomLine(
            line[31:34].split()[0], _V2000_CHARGE.get(int(line[36:39].strip() or 0), 0)
        )
        for atom_id, line in enumerate(lines[:atom_count], 1)
    }
    bonds = [
        (int(line[:3]), int(line[3:6]), int(line[6:9]))
        for line in lines[atom_count:][:bond_count]
    ]
    if (len(atoms), len(bonds)) != (atom_count, bond_count):
        raise ValueError("table is cut short")

    property_lines = lines[atom_count + bond_count :]
    if charges := _parse_v2000_property(property_lines, "CHG"):
        for atom in atoms.values():
            atom.charge = 0
    for atom_id, charge in charges:
        atoms[atom_id].charge = charge
    for atom_id, isotope in _parse_v2000_property(property_lines, "ISO"):
        atoms[atom_id].isotope = isotope
    return atoms, bonds


def _parse_v2000_property(lines: list[str], name: str) -> list[tuple[int, int]]:
    numbers = [
        int(field)
        for line in lines
        if line.startswith(f"M  {name}")
        for field in line.split()[3:]
    ]
    return list(zip(numbers[::2], numbers[1::2], strict=True))


def _parse_v3000_table(lines: list[str]) -> _ConnectionTable:
    """Parse free-format V3000 blocks. A trailing hyphen marks a line continuation."""
    text = "\n".join(line[7:] for line in lines if line.startswith("M  V30 ")).replace(
        "-\n", ""
    )
    rows = [line.split() for line in text.split("\n")]

    def get_block(name: str) -> list[list[str]]:
        return (
            rows[rows.index(["BEGIN", name]) + 1 : rows.index(["END", name])]
            if ["BEGIN", name] in rows
            else []
        )

    atoms = {}
    for atom_id, symbol, *fields in get_block("ATOM"):
        properties = dict(field.split("=", 1) for field in fields if "=" in field)
        atoms[int(atom_id)] = _AtomLine(
            symbol, int(properties.get("CHG", 0)), int(properties.get("MASS", 0))
        )
    bonds = [(int(row[2]), int(row[3]), int(row[1])) for row in get_block("BOND")]
    if get_block("CTAB")[0][:3] != ["COUNTS", str(len(atoms)), str(len(bonds))]:
        raise ValueError("table is cut short")
    return atoms, bonds

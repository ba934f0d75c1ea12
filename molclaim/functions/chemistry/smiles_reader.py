"""Parse an OpenSMILES string into a molecule (Weininger 1988)."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import compress

from molclaim.functions.chemistry.assembly import assemble_molecule
from molclaim.functions.chemistry.molecule import (
    ATOMIC_NUMBER,
    CARRIED_HYDROGEN,
    LONE_PAIR,
    Atom,
    Molecule,
    MoleculeError,
    StereoMark,
)

# Atoms that can be written without brackets, and the bond order of each bond symbol.
ORGANIC_SUBSET_SYMBOLS = frozenset("B C N O P S F Cl Br I b c n o p s".split())
BOND_ORDER = {"": 1, "-": 1, "/": 1, "\\": 1, ":": 1, "=": 2, "#": 3, "$": 4}

_TOKEN = re.compile(r"Cl|Br|\[[^\]]*\]|%[0-9]{2}|%\([0-9]{3,9}\)|.", re.DOTALL)
_RING_NUMBER = re.compile(r"%?\(?([0-9]+)\)?")
_BRACKET_ATOM = re.compile(
    r"""\[ (?P<isotope>[0-9]{1,9})? (?P<symbol>[A-Z][a-z]?|se|as|[bcnops])
        (?P<chirality>@(?:@|TH[12]|AL[12]|SP[123]|TB(?:1?[1-9]|[12]0)|OH(?:[12]?[1-9]|[123]0))?)?
        (?P<hydrogens>H[0-9]?)? (?P<charge>\+\+|--|[+-][0-9]{0,2})? (?::[0-9]+)? \]""",
    re.VERBOSE,
)
_CLOCKWISE = {"@": False, "@TH1": False, "@@": True, "@TH2": True}
_SIGN_CHARGE = {"": 0, "+": 1, "++": 2, "-": -1, "--": -2}
_REVERSED_BOND_DIRECTION = {"/": "\\", "\\": "/"}

_Bond = tuple[int, int, str]  # source atom, target atom, bond symbol
_RingEnd = tuple[int, int, str, int]  # ring number, atom, bond symbol, token position


@lru_cache(maxsize=4096)
def _parse_atom_token(token: str) -> tuple[Atom, int | None, bool, bool | None] | None:
    """Return (atom, explicit hydrogen count, aromatic flag, clockwise flag), or None if the token is not an atom."""
    if token in ORGANIC_SUBSET_SYMBOLS:
        return (ATOMIC_NUMBER[token.capitalize()], 0, 0), None, token.islower(), None
    match = _BRACKET_ATOM.fullmatch(token)
    if not match or match["symbol"].capitalize() not in ATOMIC_NUMBER:
        return None
    isotope, symbol, chirality, hydrogens, charge = match.groups("")
    charge = _SIGN_CHARGE[charge] if charge in _SIGN_CHARGE else int(charge)
    hydrogen_count = int(hydrogens[1:] or 1) if hydrogens else 0
    atom = (ATOMIC_NUMBER[symbol.capitalize()], charge, int(isotope or 0))
    return atom, hydrogen_count, symbol.islower(), _CLOCKWISE.get(chirality)


@lru_cache(maxsize=256)
def _parse_ring_number(token: str) -> int | None:
    match = _RING_NUMBER.fullmatch(token)
    return int(match[1]) if match else None


def read_smiles(smiles: str) -> Molecule:
    """Parse a SMILES string without validating valences. Raises ``MoleculeError`` with 'syntax' or 'aromaticity'."""
    parsed_atoms, atom_positions, bonds, explicit_bonds, ring_ends = _parse_tokens(
        smiles
    )
    ring_bonds, ring_positions = _close_rings(ring_ends)
    atoms, hydrogens, is_aromatic, clockwise = map(list, zip(*parsed_atoms))

    for a, b, symbol in ring_bonds:
        if a == b or b in bonds[a]:
            raise MoleculeError("syntax")
        bonds[a][b] = bonds[b][a] = BOND_ORDER[symbol]
        if symbol:
            explicit_bonds.append((a, b, symbol))
    aromatic = {
        a: [b for b in bonds[a] if is_aromatic[b]]
        for a in compress(range(len(atoms)), is_aromatic)
    }
    is_upward = {}
    for a, b, symbol in explicit_bonds:
        if symbol in _REVERSED_BOND_DIRECTION:
            is_upward[a, b], is_upward[b, a] = symbol == "/", symbol != "/"
        if a in aromatic and b in aromatic and symbol != ":":
            aromatic[a].remove(b)
            aromatic[b].remove(a)

    stereo_marks = []
    for a in (
        [a for a, chirality in enumerate(clockwise) if chirality is not None]
        if "@" in smiles
        else ()
    ):
        # Neighbours are ordered as they appear in the SMILES. A missing fourth neighbour is treated as a lone pair.
        nbrs = [*bonds[a], *[CARRIED_HYDROGEN] * hydrogens[a]]
        nbrs += [LONE_PAIR] * (len(nbrs) == 3)
        nbrs.sort(
            key=lambda b: ring_positions.get((a, b), atom_positions[a if b < 0 else b])
        )
        if len(nbrs) == 4:
            stereo_marks.append(StereoMark({a: nbrs}, clockwise[a]))

    return assemble_molecule(
        atoms,
        hydrogens,
        bonds,
        aromatic,
        stereo_marks + _double_bond_marks(bonds, is_upward),
    )


def _parse_tokens(
    smiles: str,
) -> tuple[list, list[int], list[dict[int, int]], list[_Bond], list[_RingEnd]]:
    """Validate the syntax and return the atoms, their token positions, chain bonds, explicit bonds and ring closures.

    Chain bonds are an adjacency list of bond orders. Explicit bonds are the chain bonds written with a symbol.
    """
    atoms = []
    positions = []
    bonds = []
    explicit_bonds = []
    ring_ends = []
    branch_stack = []
    current_idx, symbol, expect_atom = None, ".", True
    for position, token in enumerate(_TOKEN.findall(smiles)):
        if atom := _parse_atom_token(token):
            new_idx = len(atoms)
            if not symbol:
                bonds[current_idx][new_idx] = 1
                bonds.append({current_idx: 1})
            elif symbol == ".":
                bonds.append({})
            else:
                bonds[current_idx][new_idx] = BOND_ORDER[symbol]
                bonds.append({current_idx: BOND_ORDER[symbol]})
                explicit_bonds.append((current_idx, new_idx, symbol))
            current_idx = new_idx
            symbol = ""
            expect_atom = False
            atoms.append(atom)
            positions.append(position)
        elif not symbol and (token in BOND_ORDER or token == "."):
            symbol = token
            expect_atom = expect_atom or token == "."
        elif expect_atom:
            raise MoleculeError("syntax")
        elif token == "(" and not symbol:
            branch_stack.append(current_idx)
            expect_atom = True
        elif token == ")" and not symbol and branch_stack:
            current_idx = branch_stack.pop()
        elif (ring_number := _parse_ring_number(token)) is not None:
            ring_ends.append((ring_number, current_idx, symbol, position))
            symbol = ""
        else:
            raise MoleculeError("syntax")
    if expect_atom or symbol or branch_stack:
        raise MoleculeError("syntax")
    return atoms, positions, bonds, explicit_bonds, ring_ends


def _close_rings(
    ring_ends: list[_RingEnd],
) -> tuple[list[_Bond], dict[tuple[int, int], int]]:
    """Match ring closures by ring number.

    Return the ring bonds and a map from (atom, neighbour) to the token position of the atom's ring number.
    """
    bonds, positions, open_rings = [], {}, {}
    for ring_number, a, symbol, position in ring_ends:
        if ring_number not in open_rings:
            open_rings[ring_number] = a, symbol, position
            continue
        opening_atom, opening_symbol, opening_position = open_rings.pop(ring_number)
        if (
            opening_symbol
            and symbol
            and BOND_ORDER[opening_symbol] != BOND_ORDER[symbol]
        ):
            raise MoleculeError("syntax")
        bonds.append(
            (
                opening_atom,
                a,
                opening_symbol or _REVERSED_BOND_DIRECTION.get(symbol, symbol),
            )
        )
        positions[opening_atom, a], positions[a, opening_atom] = (
            opening_position,
            position,
        )
    if open_rings:
        raise MoleculeError("syntax")
    return bonds, positions


def _double_bond_marks(
    bonds: list[dict[int, int]], is_upward: dict[tuple[int, int], bool]
) -> list[StereoMark]:
    """Return a cis/trans stereo mark for each double bond with a directional single bond at both ends."""
    ref_atoms = dict(is_upward.keys())
    stereo_marks = []
    for a in ref_atoms:
        for b, order in bonds[a].items():
            if (
                order == 2
                and a < b
                and b in ref_atoms
                and max(len(bonds[a]), len(bonds[b])) <= 3
            ):
                substituents = {
                    end: [
                        ref_atoms[end],
                        *(
                            bonds[end].keys() - {other, ref_atoms[end]}
                            or [CARRIED_HYDROGEN]
                        ),
                    ]
                    for end, other in ((a, b), (b, a))
                }
                stereo_marks.append(
                    StereoMark(
                        substituents,
                        is_upward[a, ref_atoms[a]] != is_upward[b, ref_atoms[b]],
                    )
                )
    return stereo_marks

"""Canonical SMILES writer. All ordering uses canonical ranks, so the output depends only on the molecule."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import count
from operator import add

from molclaim.functions.chemistry.canonical import Ranks, is_odd, ranked_fragments
from molclaim.functions.chemistry.molecule import (
    AROMATIC,
    CARRIED_HYDROGEN,
    SYMBOLS,
    Atom,
    Molecule,
    StereoMark,
    free_valence,
    pair_up,
)
from molclaim.functions.chemistry.smiles_reader import ORGANIC_SUBSET_SYMBOLS

_BOND_SYMBOL = {1: "", 2: "=", 3: "#", 4: "$", AROMATIC: ""}
_AROMATIC_SYMBOLS = frozenset("b c n o p s se as".split())


class _KekuleFormRequiredError(Exception):
    """Raised when a fragment would not round-trip through aromatic (lowercase) SMILES."""


def write_smiles(
    molecule: Molecule,
    *,
    stereo: bool = True,
    kekule: bool = False,
    keep_bonds: bool = False,
) -> str:
    """Return the canonical SMILES, with aromatic atoms in lowercase unless ``kekule`` is set.

    With ``keep_bonds``, double bonds in non-aromatic rings keep their input positions.
    """
    fragments = ranked_fragments(molecule, stereo=stereo)
    if not keep_bonds:
        molecule = _canonicalize_bond_orders(molecule, fragments, kekule)

    def write_fragment(ranks: Ranks, marks: list[StereoMark]) -> str:
        try:
            return _FragmentWriter(molecule, ranks, marks, kekule).text()
        except _KekuleFormRequiredError:
            kekule_form = (
                molecule
                if keep_bonds
                else _canonicalize_bond_orders(molecule, [(ranks, marks)], True)
            )
            return _FragmentWriter(kekule_form, ranks, marks, True).text()

    return ".".join(sorted(write_fragment(*fragment) for fragment in fragments))


def _canonicalize_bond_orders(
    molecule: Molecule, fragments: list[tuple[Ranks, list[StereoMark]]], kekule: bool
) -> Molecule:
    """Reassign multiple bonds whose placement is ambiguous: those in rings or next to radicals.

    Each unit of valence beyond single bonds is a slot, and slots on adjacent atoms are matched in rank order.
    """
    bonds, rings = molecule.bonds, molecule.rings
    unpaired = list(
        map(
            free_valence,
            molecule.atoms,
            map(add, molecule.bond_orders(), molecule.hydrogens),
        )
    )
    output_types = bonds if kekule else molecule.bond_types
    if not any(unpaired) and {output_types[a][b] for a in rings for b in rings[a]} <= {
        1,
        AROMATIC,
    }:
        return molecule
    orders = [atom_bonds.copy() for atom_bonds in bonds]
    for ranks, marks in fragments:
        movable = (
            bonds
            if any(unpaired[a] for a in ranks)
            else {a: rings.get(a, ()) for a in ranks}
        )
        fixed = {a for mark in marks if len(mark.places) == 2 for a in mark.places}
        adjacency = {
            a: sorted(set(movable[a]) - fixed, key=ranks.get)
            for a in sorted(ranks.keys() - fixed, key=ranks.get)
        }
        slots = {
            a: [
                (a, i)
                for i in range(unpaired[a] + sum(bonds[a][b] - 1 for b in adjacency[a]))
            ]
            for a in adjacency
        }
        for a in adjacency:
            orders[a].update(dict.fromkeys(adjacency[a], 1))
        graph = {
            slot: [other for b in adjacency[a] for other in slots[b]]
            for a in adjacency
            for slot in slots[a]
        }
        for (a, _), (b, _) in pair_up(graph).items():
            orders[a][b] += 1
    return (
        molecule
        if orders == bonds
        else Molecule(molecule.atoms, molecule.hydrogens, orders)
    )


@lru_cache(maxsize=4096)
def _format_atom(
    atom: Atom, hydrogens: int, kinds: tuple[int, ...], order: int, chirality: str
) -> str:
    """Return an atom's SMILES token, given its bond types (``kinds``) and total Kekulé bond ``order``."""
    element, charge, isotope = atom
    symbol = SYMBOLS[element - 1]
    explicit_order = order
    implicit_order = None
    if AROMATIC in kinds:
        # Aromatic bonds are written as single, so a parser must be able to infer whether one of them is double.
        symbol = symbol.lower()
        explicit_order = sum(
            1 if bond_type == AROMATIC else bond_type for bond_type in kinds
        )
        implicit_order = order - explicit_order
        if symbol not in _AROMATIC_SYMBOLS or implicit_order != (
            free_valence(atom, explicit_order + hydrogens, True) > 0
        ):
            raise _KekuleFormRequiredError
    can_omit_h = free_valence(atom, explicit_order) == hydrogens + (
        implicit_order or 0
    ) and not (implicit_order == 0 and hydrogens)
    if (
        symbol in ORGANIC_SUBSET_SYMBOLS
        and can_omit_h
        and not (charge or isotope or chirality)
    ):
        return symbol
    hydrogen_text = {0: "", 1: "H"}.get(hydrogens, f"H{hydrogens}")
    charge_text = {0: "", 1: "+", -1: "-"}.get(charge, f"{charge:+}")
    return f"[{isotope or ''}{symbol}{chirality}{hydrogen_text}{charge_text}]"


def _assign_bond_directions(
    molecule: Molecule, marks: list[StereoMark], position: dict[int, int]
) -> dict:
    """Return ``{(atom, neighbour): is_up}`` for the single bonds that encode double-bond stereochemistry."""
    marks = sorted(
        (m for m in marks if len(m.places) == 2),
        key=lambda m: sorted(map(position.get, m.places)),
    )
    ends = {a for mark in marks for a in mark.places}
    bonds = molecule.bonds
    upward = {}

    def bond_priority(a: int, b: int) -> tuple:
        """Sort bonds that are directional anyway first; hydrogens and bonds that would mark a third double bond last."""
        if b < 0:
            return True, not molecule.hydrogens[a], False, len(position)
        adds_stereo = b not in ends and any(
            o == 2 and not ends.isdisjoint(bonds[c]) for c, o in bonds[b].items()
        )
        return (
            (a, b) not in upward and b not in ends,
            bonds[a][b] > 1,
            adds_stereo,
            position[b],
        )

    for neighbours, opposite in marks:
        sides = {
            a: side
            for a, side in zip(sorted(neighbours, key=position.get), (False, opposite))
        }
        relative = {
            (a, b): sides[a] ^ bool(neighbours[a].index(b))
            for a in sides
            for b in neighbours[a]
        }
        selected = [
            (a, min(neighbours[a], key=lambda b: bond_priority(a, b))) for a in sides
        ]
        selected += [(a, b) for a, b in relative if b in ends]
        # Conjugated double bonds share a single bond, so keep the direction assigned by the earlier one.
        flip = next(
            (upward[bond] ^ up for bond, up in relative.items() if bond in upward),
            relative[selected[0]],
        )
        for a, b in selected:
            upward[a, b] = relative[a, b] ^ flip
            upward[b, a] = not upward[a, b]
    return upward


class _FragmentWriter:
    """Serializes one fragment by depth-first traversal, lowest rank first. Back edges become ring closures."""

    def __init__(
        self, molecule: Molecule, ranks: Ranks, marks: list[StereoMark], kekule: bool
    ):
        self.molecule = molecule
        self.types = molecule.bonds if kekule else molecule.bond_types
        self.parent, self.children = self._walk(ranks)
        self.position = dict(zip(self.parent, count()))
        self.centres = {
            a: mark for mark in marks if len(mark.places) == 1 for a in mark.places
        }
        self.upward = (
            _assign_bond_directions(molecule, marks, self.position)
            if len(self.centres) < len(marks)
            else {}
        )
        self.spelling_hydrogen = {a for a, b in self.upward if b == CARRIED_HYDROGEN}
        self.open_rings: dict[tuple[int, int], int] = {}

    def _walk(self, ranks: Ranks) -> tuple[dict[int, int | None], dict[int, list[int]]]:
        types = self.types
        stack = [min(ranks, key=ranks.get)]
        parent = {}
        children = {None: []}
        predecessor = {stack[0]: None}
        while stack:
            a = stack.pop()
            if a not in parent:
                parent_atom = parent[a] = predecessor[a]
                children[a], unvisited = [], []
                children[parent_atom].append(a)
                for b in types[a]:
                    if b not in parent:
                        predecessor[b] = a
                        unvisited.append(b)
                if (
                    len(unvisited) > 2
                    or len(unvisited) == 2
                    and ranks[unvisited[0]] < ranks[unvisited[1]]
                ):
                    unvisited.sort(key=ranks.get, reverse=True)
                stack += unvisited
        return parent, children

    def text(self) -> str:
        atoms = self.molecule.atoms
        hydrogens = self.molecule.hydrogens
        bonds = self.molecule.bonds
        types = self.types
        parent = self.parent
        children = self.children
        upward = self.upward
        stereo_atoms = self.centres.keys() | self.spelling_hydrogen
        tokens = []
        for a, parent_atom in parent.items():
            bond_types, tree_degree, closures = types[a], len(children[a]), ()
            if parent_atom is not None:
                siblings = children[parent_atom]
                bond_type = bond_types[parent_atom]
                tree_degree = tree_degree + 1
                if len(siblings) > 1:
                    # Every child but the last is a branch.
                    tokens.append(
                        "(" if a == siblings[0] else ")" if a == siblings[-1] else ")("
                    )
                # Most bonds are implicit and need no symbol.
                if (
                    upward
                    or bond_type != AROMATIC
                    and (bond_type != 1 or AROMATIC in bond_types.values())
                ):
                    tokens.append(self._bond(parent_atom, a))
            if tree_degree < len(bond_types):
                closures = [
                    b for b in bond_types if b != parent_atom and parent[b] != a
                ]
                if len(closures) > 1:
                    closures.sort(key=self.position.get)
            if a in stereo_atoms:
                tokens += [
                    self._atom(a, closures),
                    *[self._ring_number(a, b) for b in closures],
                ]
                if a in self.spelling_hydrogen:
                    tokens.append(f"({self._bond(a, CARRIED_HYDROGEN)}[H])")
            else:
                tokens.append(
                    _format_atom(
                        atoms[a],
                        hydrogens[a],
                        tuple(bond_types.values()),
                        sum(bonds[a].values()),
                        "",
                    )
                )
                for b in closures:
                    tokens.append(self._ring_number(a, b))
        return "".join(tokens)

    def _bond(self, a: int, b: int) -> str:
        bond_type = self.types[a].get(b)
        if self.upward and (a, b) in self.upward:
            if bond_type == AROMATIC:
                raise _KekuleFormRequiredError
            return "/" if self.upward[a, b] else "\\"
        joins_aromatic_atoms = (
            bond_type == 1
            and AROMATIC in self.types[a].values()
            and AROMATIC in self.types[b].values()
        )
        return "-" if joins_aromatic_atoms else _BOND_SYMBOL[bond_type]

    def _atom(self, a: int, closures: Sequence[int]) -> str:
        molecule = self.molecule
        bond_types = tuple(self.types[a].values())
        hydrogens = molecule.hydrogens[a]
        order = sum(molecule.bonds[a].values())
        if a in self.spelling_hydrogen:
            hydrogens = hydrogens - 1
            bond_types = (*bond_types, 1)
            order = order + 1
        chirality = self._chirality(a, closures) if a in self.centres else ""
        return _format_atom(molecule.atoms[a], hydrogens, bond_types, order, chirality)

    def _chirality(self, a: int, closures: Sequence[int]) -> str:
        """Return the stereocentre's chirality symbol, adjusted for the neighbour order in the output."""
        neighbours = self.centres[a].places[a]
        parity = self.centres[a].odd
        implicit = sorted((b for b in neighbours if b < 0), reverse=True)
        output_order = [
            b
            for b in (self.parent[a], *implicit, *closures, *self.children[a])
            if b is not None
        ]
        return (
            "@@"
            if parity ^ is_odd([neighbours.index(b) for b in output_order])
            else "@"
        )

    def _ring_number(self, a: int, b: int) -> str:
        if (b, a) in self.open_rings:
            bond, number = "", self.open_rings.pop((b, a))
        else:
            bond, number = self._bond(a, b), 1
            while number in self.open_rings.values():
                number += 1
            self.open_rings[a, b] = number
        return bond + (
            str(number)
            if number < 10
            else f"%{number}" if number < 100 else f"%({number})"
        )

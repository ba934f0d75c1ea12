"""Brute-force reference implementations of the cheminformatics algorithms."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from functools import cache, cached_property
from itertools import combinations

ELEMENTS = """H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr
    Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe""".split()
NORMAL_VALENCES = dict(
    B=[3],
    C=[4],
    N=[3, 5],
    O=[2],
    Si=[4],
    P=[3, 5],
    S=[2, 4, 6],
    F=[1],
    Cl=[1],
    Br=[1],
    I=[1],
)
MAX_VALENCE = dict(H=1, F=1, Cl=1, Br=1, O=2, B=3, N=3, C=4, Si=4, I=5, S=6, P=7)
BOND_ORDERS = {"=": 2, "#": 3, "$": 4}
BOND_PATTERN = r"[-=#$:/\\]"
ATOM_PATTERN = re.compile(
    r"(Cl|Br|[BCNOPSFIbcnops])|\[(\d*)([A-Z][a-z]?|se|as|[bcnops])(@{0,2})(H\d?)?([-+]\d*)?(?::\d+)?\]",
    re.A,
)
RING_CLOSURE_PATTERN = re.compile(rf"({BOND_PATTERN}?)(?:(\d)|%(\d\d))", re.A)


class InvalidMoleculeError(Exception):
    pass


@dataclass
class Atom:
    element: str
    charge: int = 0
    isotope: int = 0
    hydrogens: int | None = None
    lower: bool = False
    chirality: str = ""
    written: list = field(default_factory=list)

    @property
    def counts_as(self):
        return dict(enumerate(ELEMENTS)).get(ELEMENTS.index(self.element) - self.charge)


class MolecularGraph:
    def __init__(self, atoms, bonds, bond_directions=None):
        self.atoms, self.up = atoms, bond_directions or {}
        self.bonds = {
            a: {b: order for b, order in bonds[a].items() if b in atoms} for a in atoms
        }

    def reach(self, start, excluded_bond=None):
        visited, queue = {start}, [start]
        for a in queue:
            for b in self.bonds[a]:
                if b not in visited and {a, b} != excluded_bond:
                    visited.add(b)
                    queue.append(b)
        return queue

    @cached_property
    def pieces(self):
        fragments, visited = [], set()
        for a in self.atoms:
            if a not in visited:
                fragments.append(self.reach(a))
                visited.update(fragments[-1])
        return fragments

    @cached_property
    def framework(self):
        framework_atoms = set(self.atoms)
        while terminal_atoms := {
            a for a in framework_atoms if len(framework_atoms & set(self.bonds[a])) < 2
        }:
            framework_atoms -= terminal_atoms
        return framework_atoms

    @cached_property
    def ring_bonds(self):
        scaffold = self.only(self.framework)
        return {
            (a, b)
            for a in scaffold.atoms
            for b in scaffold.bonds[a]
            if b in scaffold.reach(a, {a, b})
        }

    def in_ring(self, a):
        return any((a, b) in self.ring_bonds for b in self.bonds[a])

    def electrons(self, a):
        atom = self.atoms[a]
        multiple_bonds = [(b, order) for b, order in self.bonds[a].items() if order > 1]
        if (
            len(multiple_bonds) == 1
            and multiple_bonds[0][1] == 2
            and (a, multiple_bonds[0][0]) in self.ring_bonds
        ):
            return 1
        exocyclic = [
            self.atoms[b].element
            for b, order in multiple_bonds
            if order == 2 and (a, b) not in self.ring_bonds
        ]
        if atom.element == "C" and {"N", "O", "S"} & set(exocyclic):
            return 0
        return (
            2
            if atom.element in ("N", "O", "S")
            and not atom.charge
            and not multiple_bonds
            else 100
        )

    @cached_property
    def types(self):
        bond_types = {a: dict(self.bonds[a]) for a in self.atoms}

        def mark_aromatic_rings(path):
            for b in self.bonds[path[-1]]:
                if (
                    b == path[0]
                    and len(path) > 2
                    and sum(map(self.electrons, path)) in (6, 10)
                ):
                    for x, y in zip(path, [*path[1:], b]):
                        bond_types[x][y] = bond_types[y][x] = 12
                elif (
                    b > path[0]
                    and b not in path
                    and len(path) < 10
                    and (path[-1], b) in self.ring_bonds
                ):
                    mark_aromatic_rings([*path, b])

        for a in self.atoms:
            mark_aromatic_rings([a])
        return bond_types

    def only(self, atoms):
        return MolecularGraph({a: self.atoms[a] for a in atoms}, self.bonds, self.up)

    def typed_part(self, atoms):
        subgraph = self.only(atoms)
        subgraph.types = {
            a: {b: self.types[a][b] for b in subgraph.bonds[a]} for a in subgraph.atoms
        }
        return subgraph

    @property
    def hydrogens(self):
        return sum(atom.hydrogens for atom in self.atoms.values())

    @cached_property
    def codes(self):
        def hash_combine(seed, *values):
            for value in values:
                seed ^= (value + 2654435769 + 64 * seed + seed // 4) % 2**32
            return seed

        ids = {
            a: hash_combine(
                0,
                *(
                    ELEMENTS.index(atom.element) + 1,
                    len(self.bonds[a]) + atom.hydrogens,
                    atom.hydrogens,
                ),
                *(atom.charge, atom.isotope, *[1] * self.in_ring(a)),
            )
            for a, atom in self.atoms.items()
        }
        initial_ids = set(ids.values())
        ids_by_env = defaultdict(list)
        for radius in (1, 2):
            neighbours = {
                a: sorted((bond_type, ids[b]) for b, bond_type in self.types[a].items())
                for a in ids
            }
            ids = {
                a: hash_combine(
                    radius - 1,
                    ids[a],
                    *(hash_combine(0, *pair) for pair in neighbours[a]),
                )
                for a in ids
            }
            for a in ids:
                inner = [a] if radius == 1 else [a, *self.bonds[a]]
                ids_by_env[
                    frozenset(frozenset((x, y)) for x in inner for y in self.bonds[x])
                ].append((radius, ids[a]))
        return initial_ids | {
            min(candidates)[1] for env, candidates in ids_by_env.items() if env
        }

    @cached_property
    def bits(self):
        return sorted({identifier % 1024 for identifier in self.codes})

    @cached_property
    def mask(self):
        return sum(1 << bit for bit in self.bits)


def build_graph(atoms, bonds, kekulizable_bonds, bond_directions=None):
    graph = MolecularGraph(atoms, bonds)
    bonds = graph.bonds

    def get_free_valence(a, valences):
        used = sum(bonds[a].values()) + (atoms[a].hydrogens or 0)
        return min(
            [v - used for v in valences.get(atoms[a].counts_as, []) if v >= used],
            default=0,
        )

    def kekulize(unmatched):
        if not unmatched:
            return True
        a = min(unmatched)
        for b in bonds[a]:
            if (
                b in unmatched
                and {a, b} in kekulizable_bonds
                and (a, b) in graph.ring_bonds
                and kekulize(unmatched - {a, b})
            ):
                bonds[a][b] = bonds[b][a] = 2
                return True
        return False

    aromatic = [a for a in atoms if atoms[a].lower]
    ring_valences = NORMAL_VALENCES | dict(Se=[2, 4, 6], As=[3, 5])
    if not all(map(graph.in_ring, aromatic)) or not kekulize(
        {a for a in aromatic if get_free_valence(a, ring_valences)}
    ):
        raise InvalidMoleculeError("aromaticity")
    for a, atom in atoms.items():
        atom.hydrogens = (
            get_free_valence(a, NORMAL_VALENCES)
            if atom.hydrogens is None
            else atom.hydrogens
        )
        if sum(bonds[a].values()) + atom.hydrogens > MAX_VALENCE.get(
            atom.counts_as, 1000
        ):
            raise InvalidMoleculeError("valence")
    explicit_atoms = dict(atoms)
    for a, atom in atoms.items():
        for b in bonds[a]:
            if (atom.element, atom.charge, atom.isotope) == ("H", 0, 0) and atoms[
                b
            ].element != "H":
                atoms[b].hydrogens += 1
                del explicit_atoms[a]
    return MolecularGraph(explicit_atoms, bonds, bond_directions)


def parse_smiles(text):
    atoms = {}
    bonds = defaultdict(dict)
    kekulizable_bonds = []
    bond_directions = {}
    open_rings = {}

    def add_bond(a, b, symbol):
        if a == b or b in bonds[a]:
            raise InvalidMoleculeError("syntax")
        bonds[a][b] = bonds[b][a] = BOND_ORDERS.get(symbol, 1)
        if symbol in ("", ":"):
            kekulizable_bonds.append({a, b})
        if symbol in ("/", "\\"):
            bond_directions[a, b], bond_directions[b, a] = symbol == "/", symbol == "\\"

    def parse_chain(pos, previous):
        while True:
            symbol = (
                re.compile(rf"{BOND_PATTERN}|\.|").match(text, pos)[0]
                if previous is not None
                else ""
            )
            if not (match := ATOM_PATTERN.match(text, pos + len(symbol))):
                raise InvalidMoleculeError("syntax")
            organic_symbol, isotope, element, chirality, hydrogens, charge = (
                match.groups("")
            )
            if (organic_symbol or element).capitalize() not in ELEMENTS:
                raise InvalidMoleculeError("syntax")
            a, pos = len(atoms), match.end()
            atom = atoms[a] = Atom(
                (organic_symbol or element).capitalize(),
                lower=(organic_symbol or element).islower(),
                chirality=chirality,
            )
            if not organic_symbol:
                atom.isotope, atom.charge = int(isotope or 0), int(
                    charge + "1" if len(charge) == 1 else charge or 0
                )
                atom.hydrogens = int(hydrogens[1:] or len(hydrogens))
            if previous is not None and symbol != ".":
                add_bond(previous, a, symbol)
                atoms[previous].written.append(a)
                atom.written.append(previous)
            atom.written.append("implied")
            while match := RING_CLOSURE_PATTERN.match(text, pos):
                pos = match.end()
                ring_label = f"ring {int(match[2] or match[3])}"
                if ring_label not in open_rings:
                    open_rings[ring_label] = a, match[1]
                    atom.written.append(ring_label)
                    continue
                b, opening_symbol = open_rings.pop(ring_label)
                if (
                    opening_symbol
                    and match[1]
                    and BOND_ORDERS.get(opening_symbol) != BOND_ORDERS.get(match[1])
                ):
                    raise InvalidMoleculeError("syntax")
                add_bond(
                    *((b, a, opening_symbol) if opening_symbol else (a, b, match[1]))
                )
                atom.written.append(b)
                atoms[b].written[atoms[b].written.index(ring_label)] = a
            while text[pos : pos + 1] == "(":
                pos = parse_chain(pos + 1, a) + 1
                if pos > len(text):
                    raise InvalidMoleculeError("syntax")
            if text[pos : pos + 1] in ("", ")"):
                return pos
            previous = a

    if parse_chain(0, None) < len(text) or open_rings:
        raise InvalidMoleculeError("syntax")
    return build_graph(atoms, bonds, kekulizable_bonds, bond_directions)


@cache
def read(text):
    """Parse the first token of ``text`` as SMILES and return ``(graph, None)`` or ``(None, error)``."""
    try:
        return parse_smiles(("".join((text or "").split()[:1]))), None
    except InvalidMoleculeError as error:
        return None, str(error)


def try_parse_smiles(text):
    return read(text)[0]


def read_sdf_record(lines):
    """Parse the lines of an SDF record and return ``(graph, None)`` or ``(None, error)``."""
    atoms = {}
    bonds = defaultdict(dict)
    kekulizable_bonds = []
    if "M  END" not in lines[4:] or not lines[3].endswith(("V2000", "V3000")):
        return None, "format"
    if "V2000" in lines[3]:
        counts = int(lines[3][:3]), int(lines[3][3:6])
        atoms = {
            a: Atom(line.split()[3])
            for a, line in enumerate((x for x in lines[4:] if x.count(".") == 3), 1)
        }
        bond_rows = [
            (line[6:9], line[:3], line[3:6])
            for line in lines[4:]
            if re.fullmatch(r"[ \d]{9,}", line)
        ]
        for line in lines:
            if line[:6] in ("M  CHG", "M  ISO"):
                for a, value in re.findall(r"(\d+) +(-?\d+)", line[9:]):
                    setattr(
                        atoms[int(a)],
                        "charge" if "CHG" in line else "isotope",
                        int(value),
                    )
    else:
        counts = tuple(
            map(int, re.search(r"COUNTS (\d+) (\d+)", "\n".join(lines)).groups())
        )
        for line in lines:
            if match := re.match(r"M  V30 (\d+) ([A-Z*]\w*) ", line):
                properties = dict(re.findall(r"(CHG|MASS)=(-?\d+)", line))
                atoms[int(match[1])] = Atom(
                    match[2],
                    int(properties.get("CHG", 0)),
                    int(properties.get("MASS", 0)),
                )
        bond_rows = re.findall(r"(?m)^M  V30 \d+ (\d+) (\d+) (\d+)", "\n".join(lines))
    if counts != (len(atoms), len(bond_rows)):
        return None, "format"
    for bond_type, a, b in (map(int, row) for row in bond_rows):
        bonds[a][b] = bonds[b][a] = bond_type % 4 or 1
        if bond_type == 4:
            atoms[a].lower = atoms[b].lower = True
            kekulizable_bonds.append({a, b})
    try:
        return (
            (build_graph(atoms, bonds, kekulizable_bonds), None)
            if atoms
            else (None, "empty")
        )
    except (InvalidMoleculeError, ValueError):
        return None, "chemistry"


def find_subgraph_matches(query, target, atoms_match, typed):
    search_order = [a for fragment in query.pieces for a in fragment]
    stack = [{}]
    while stack:
        mapping = stack.pop()
        if len(mapping) == len(search_order):
            yield mapping
            continue
        a = search_order[len(mapping)]
        mapped_neighbours = [b for b in query.bonds[a] if b in mapping]
        for x in (
            target.bonds[mapping[mapped_neighbours[0]]]
            if mapped_neighbours
            else target.atoms
        ):
            if (
                atoms_match(a, x)
                and x not in mapping.values()
                and all(mapping[b] in target.bonds[x] for b in mapped_neighbours)
            ):
                if not typed or all(
                    query.types[a][b] == target.types[x][mapping[b]]
                    for b in mapped_neighbours
                ):
                    stack.append(mapping | {a: x})


def contains(compound, query):
    def atoms_match(a, x):
        query_atom = query.atoms[a]
        target_atom = compound.atoms[x]
        return (
            query_atom.element == target_atom.element
            and query_atom.charge in (0, target_atom.charge)
            and query_atom.isotope in (0, target_atom.isotope)
        )

    return formula(query) <= formula(compound) and any(
        find_subgraph_matches(query, compound, atoms_match, typed=True)
    )


@cache
def formula(molecule):
    return Counter(atom.element for atom in molecule.atoms.values())


@cache
def colours(molecule, typed):
    labels = {
        a: x.element if typed else (x.element, x.charge, x.isotope, x.hydrogens)
        for a, x in molecule.atoms.items()
    }
    for _ in range(4):
        labels = {
            a: hash(
                (str(labels[a]), *sorted(str(labels[b]) for b in molecule.bonds[a]))
            )
            for a in labels
        }
    return labels


def find_isomorphisms(one, other, typed=False):
    labels = colours(one, typed)
    other_labels = colours(other, typed)
    if sorted(labels.values()) == sorted(other_labels.values()):
        yield from find_subgraph_matches(
            one, other, lambda a, x: labels[a] == other_labels[x], typed
        )


def same_structure(one, other):
    return any(find_isomorphisms(one, other))


def same_shape(one, other):
    return any(find_isomorphisms(one, other, typed=True))


def get_stereo_configurations(molecule, mapping):
    """Return ``{site: parity}`` for each stereo-marked atom and double bond, with atom IDs renumbered by ``mapping``."""
    parities = {}
    for a, atom in molecule.atoms.items():
        neighbours = [
            b for b in atom.written if b != "implied" or len(atom.written) < 5
        ]
        if atom.chirality and len(neighbours) == 4 and atom.hydrogens < 2:
            order = [mapping.get(b, -2 if b == "implied" else -1) for b in neighbours]
            parities[frozenset([mapping[a]])] = (
                len(atom.chirality) + sum(x > y for x, y in combinations(order, 2))
            ) % 2
        for b in molecule.bonds[a]:
            if (
                molecule.up
                and molecule.types[a][b] == 2
                and max(atom.hydrogens, molecule.atoms[b].hydrogens) < 2
            ):
                sides = []
                for end, other in ((a, b), (b, a)):
                    reference_atom = max(
                        (mapping[x] for x in molecule.bonds[end] if x != other),
                        default=-1,
                    )
                    sides.append(
                        {
                            up == (mapping.get(x, -1) == reference_atom)
                            for (src, x), up in molecule.up.items()
                            if src == end
                        }
                    )
                if all(sides):
                    parities[frozenset((mapping[a], mapping[b]))] = int(
                        sides[0] == sides[1]
                    )
    return parities


@cache
def telling_places(molecule):
    parities = get_stereo_configurations(molecule, {a: a for a in molecule.atoms})
    automorphisms = (
        [
            (mapping, get_stereo_configurations(molecule, mapping))
            for mapping in find_isomorphisms(molecule, molecule)
        ]
        if parities
        else []
    )
    while True:
        permuted = [
            {
                site: mapped[site]
                for site in (frozenset(map(mapping.get, s)) for s in parities)
            }
            for mapping, mapped in automorphisms
        ]
        stereogenic = {
            site: parity
            for site, parity in parities.items()
            if parities | {site: 1 - parity} not in permuted
        }
        if stereogenic == parities:
            return parities
        parities = stereogenic


def same_isomer(one, other):
    def map_parities(mapping):
        parities = get_stereo_configurations(one, mapping)
        return {
            site: parities[site]
            for site in (frozenset(map(mapping.get, s)) for s in telling_places(one))
        }

    return any(
        map_parities(mapping) == telling_places(other)
        for mapping in find_isomorphisms(one, other)
    )


def assign_equivalence_classes(molecules, is_equivalent=same_structure):
    """Map each ID in ``{id: graph}`` to the smallest ID in its equivalence class."""
    representatives, class_ids = defaultdict(list), {}
    for key in sorted(molecules):
        candidates = representatives[
            tuple(sorted(colours(molecules[key], is_equivalent is same_shape).values()))
        ]
        class_ids[key] = next(
            (
                other
                for other in candidates
                if is_equivalent(molecules[key], molecules[other])
            ),
            key,
        )
        if class_ids[key] == key:
            candidates.append(key)
    return class_ids


@cache
def desalted(molecule, salts):
    def is_salt(fragment):
        return any(
            len(salt.atoms) == len(fragment)
            and same_shape(molecule.only(fragment), salt)
            for salt in salts
        )

    parent_atoms = [
        a for fragment in molecule.pieces if not is_salt(fragment) for a in fragment
    ]
    return (
        molecule
        if len(parent_atoms) == len(molecule.atoms)
        else molecule.only(parent_atoms)
    )


def count_fingerprint_overlap(one, other):
    """Return the number of set bits in the intersection and in the union of two fingerprints."""
    return (one.mask & other.mask).bit_count(), (one.mask | other.mask).bit_count()


def tanimoto(one, other):
    intersection_size, union_size = count_fingerprint_overlap(one, other)
    return intersection_size / union_size

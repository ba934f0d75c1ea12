"""SQL expressions that compute Morgan fingerprint atom environments (Rogers and Hahn 2010) from an ``atoms`` column.

Each iteration hashes an atom's previous code and those of its neighbours into a new 32-bit code.
Spark evaluates these expressions in interpreted mode, so use them for analysing the unfolded codes;
``MoleculeBatch`` computes the folded bits faster.
"""

from __future__ import annotations

# ``place`` is the neighbour's index in the same array, and ``bond`` is a bond ID shared by both of its atoms.
ATOMS = """array<struct<
    element: bigint, charge: bigint, isotope: bigint, hydrogens: bigint, in_ring: boolean,
    neighbours: array<struct<place: int, bond_type: bigint, bond: bigint>>>>"""

# 32-bit golden ratio constant used to combine hashes.
_GOLDEN_RATIO_32 = 2654435769
_CODE_MASK = (1 << 32) - 1


def _atom_codes() -> str:
    """Build SQL that hashes each atom's invariants into its radius-0 code."""
    invariants = "atom.element, size(atom.neighbours) + atom.hydrogens, atom.hydrogens, atom.charge, atom.isotope"
    return f"""transform(atoms, atom -> aggregate(
        array({invariants}), 0L,
        (code, trait) -> {_hash_combine_sql("code", "trait")},
        code -> if(atom.in_ring, {_hash_combine_sql("code", "1")}, code)))"""


def _next_radius_codes_sql(codes: str, radius: int) -> str:
    """Build SQL that derives the next radius's codes from ``codes``, hashing neighbours in (bond type, code) order."""
    neighbour_hash = _hash_combine_sql(
        f"(shiftright(link, 32) + {_GOLDEN_RATIO_32})", "link"
    )
    return f"""zip_with(atoms, {codes}, (atom, own) -> aggregate(
        sort_array(transform(atom.neighbours, near -> shiftleft(near.bond_type, 32) | {codes}[near.place])),
        {_hash_combine_sql(f"{radius}L", "own")},
        (code, link) -> {_hash_combine_sql("code", neighbour_hash)}))"""


def _environments_sql(radius_1_codes: str, radius_2_codes: str) -> str:
    """Build SQL for the radius 1 and 2 environments with at least one bond, sorted by bond set hash, radius and code."""
    radius_2_bonds = "array_distinct(flatten(transform(atom.neighbours, near -> atoms[near.place].neighbours.bond)))"

    def build_sql(radius: int, codes: str, bonds: str) -> str:
        entry = f"struct(xxhash64(sort_array({bonds})) AS cover, {radius} AS radius, code AS code)"
        return f"zip_with(atoms, {codes}, (atom, code) -> if(size(atom.neighbours) > 0, {entry}, NULL))"

    first = build_sql(1, radius_1_codes, "atom.neighbours.bond")
    second = build_sql(2, radius_2_codes, radius_2_bonds)
    return f"sort_array(array_compact(concat({first}, {second})))"


def _distinct_codes_sql(atom_codes: str, environments: str) -> str:
    """Build SQL for the distinct atom and environment codes, keeping only the first environment per bond set."""
    deduplicated = f"filter({environments}, (own, place) -> place = 0 OR own.cover != {environments}[place - 1].cover)"
    return f"array_union({atom_codes}, {deduplicated}.code)"


def _hash_combine_sql(state: str, value: str) -> str:
    return f"(({state} ^ ({value} + {_GOLDEN_RATIO_32} + shiftleft({state}, 6) + shiftright({state}, 2))) & {_CODE_MASK})"


# Steps that derive a molecule's ``codes`` from ``atoms``, as {output column: (upstream column, SQL expression)}.
STEPS = {
    "radius_0": ("atoms", _atom_codes()),
    "radius_1": ("radius_0", _next_radius_codes_sql("radius_0", 0)),
    "radius_2": ("radius_1", _next_radius_codes_sql("radius_1", 1)),
    "environments": ("radius_2", _environments_sql("radius_1", "radius_2")),
    "codes": ("environments", _distinct_codes_sql("radius_0", "environments")),
}

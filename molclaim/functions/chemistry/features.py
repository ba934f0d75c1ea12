"""Vectorized search features for a batch of molecules, computed on flat atom and bond arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa

from molclaim.functions.chemistry.molecule import Molecule

FINGERPRINT_BITS = 1024
FINGERPRINT_RADIUS = 2
FINGERPRINT_WORDS = FINGERPRINT_BITS // 64
MAX_SCREEN_PATH_LENGTH = 6
# Path hashes are 31 bits. Those that fit in 29 bits are indexed: a quarter of the open walks, and all atoms and rings.
_PATH_BITS, _INDEXED_PATH_BITS = 31, 29

# Golden ratio constants for the 32-bit and 64-bit hash functions.
_GOLDEN_RATIO_32 = np.uint32(2654435769)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def _hash_combine(state: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Combine ``values`` into ``state`` with the 32-bit hash used for Morgan codes."""
    for value in values:
        state = state ^ (
            value.astype(np.uint32) + _GOLDEN_RATIO_32 + (state << 6) + (state >> 2)
        )
    return state


def _hash64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each value."""
    hashes = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for _ in range(3):
        hashes = (hashes ^ (hashes >> 31)) * _GOLDEN_RATIO_64
    return hashes


def _path_hash(path_codes: np.ndarray, always_indexed: np.ndarray | bool) -> np.ndarray:
    hashes = path_codes * _GOLDEN_RATIO_64 >> (64 - _PATH_BITS)
    hashes[always_indexed] >>= _PATH_BITS - _INDEXED_PATH_BITS
    return hashes


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges into parallel arrays of (range index, value)."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return range_idx, (starts - np.cumsum(lengths) + lengths)[range_idx] + np.arange(
        len(range_idx)
    )


def _distinct_pairs(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (key, 32-bit value) pairs in ascending order."""
    packed = np.sort(keys.astype(np.int64) << 32 | values.astype(np.int64))
    packed = packed[np.diff(packed, prepend=-1) != 0]
    return packed >> 32, packed & 0xFFFFFFFF


class MoleculeBatch:
    """Molecules concatenated into flat arrays. Each bond is two directed edges (steps), sorted by source atom."""

    def __init__(self, molecules: list[Molecule]):
        def flatten(iterables) -> np.ndarray:
            return np.fromiter(chain.from_iterable(iterables), np.int64)

        atom_counts = np.array([len(m.atoms) for m in molecules], np.int64)
        adjacency = [types for m in molecules for types in m.bond_types]
        self.size = len(molecules)
        self.owner = np.repeat(np.arange(self.size), atom_counts)
        self.element, self.charge, self.isotope = (
            flatten(a for m in molecules for a in m.atoms).reshape(-1, 3).T
        )
        self.hydrogens = flatten(m.hydrogens for m in molecules)
        self.in_ring = flatten(
            map(m.rings.__contains__, range(len(m.atoms))) for m in molecules
        ).astype(np.bool_)
        self.degree = np.fromiter(map(len, adjacency), np.int64)
        self.first_step = np.cumsum(self.degree) - self.degree
        self.source = np.repeat(np.arange(len(adjacency)), self.degree)
        self.target = (
            flatten(adjacency)
            + (np.cumsum(atom_counts) - atom_counts)[self.owner[self.source]]
        )
        self.bond_type = flatten(map(dict.values, adjacency))

    def as_atoms(self) -> pa.ListArray:
        """Return a list of atom structs per molecule, each with a list of its neighbours."""
        atom_offsets = np.searchsorted(self.owner, np.arange(self.size + 1))
        local_targets = (self.target - atom_offsets[self.owner[self.source]]).astype(
            np.int32
        )
        bond_keys = np.minimum(self.source, self.target) * len(self.owner) + np.maximum(
            self.source, self.target
        )
        edges = pa.StructArray.from_arrays(
            [local_targets, self.bond_type, bond_keys], ["place", "bond_type", "bond"]
        )
        atoms = {
            name: getattr(self, name)
            for name in ("element", "charge", "isotope", "hydrogens", "in_ring")
        }
        atoms["neighbours"] = pa.ListArray.from_arrays(
            np.append(self.first_step, len(edges)), edges
        )
        return pa.ListArray.from_arrays(
            atom_offsets, pa.record_batch(atoms).to_struct_array()
        )

    def _steps_from(self, atoms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (index into ``atoms``, edge index) for every outgoing edge of ``atoms``."""
        return _expand_ranges(self.first_step[atoms], self.degree[atoms])

    @cached_property
    def fingerprint_bits(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (molecule, bit) for each set bit of the Morgan fingerprints (Rogers and Hahn 2010).

        Atom environments that cover the same bonds are deduplicated, keeping the smallest radius, then code.
        """
        codes = atom_codes = self._atom_codes()
        bonded_atoms = np.flatnonzero(self.degree)
        environments = []
        for radius, bond_set_hashes in enumerate(self._covers()):
            codes = self._widened(codes, radius)
            sorted_atoms = bonded_atoms[np.argsort(codes[bonded_atoms])]
            environments.append(
                (
                    bond_set_hashes[sorted_atoms],
                    self.owner[sorted_atoms],
                    codes[sorted_atoms],
                )
            )
        env_keys, mol_indices, env_codes = map(np.concatenate, zip(*environments))
        _, first_idx = np.unique(env_keys, return_index=True)
        bits = np.append(atom_codes, env_codes[first_idx]) % FINGERPRINT_BITS
        return _distinct_pairs(np.append(self.owner, mol_indices[first_idx]), bits)

    def _atom_codes(self) -> np.ndarray:
        zeros = np.zeros(len(self.owner), np.uint32)
        codes = _hash_combine(
            zeros,
            self.element,
            self.degree + self.hydrogens,
            self.hydrogens,
            self.charge,
            self.isotope,
        )
        return np.where(self.in_ring, _hash_combine(codes, self.in_ring), codes)

    def _widened(self, codes: np.ndarray, radius: int) -> np.ndarray:
        """Compute the next radius's codes: hash each atom's code with its neighbours', sorted by bond type and code."""
        order = np.argsort(
            self.source << 36 | self.bond_type << 32 | codes[self.target]
        )
        nbr_hashes = _hash_combine(
            np.zeros(len(order), np.uint32),
            self.bond_type[order],
            codes[self.target[order]],
        )
        next_codes = _hash_combine(np.full(len(codes), radius, np.uint32), codes)
        for i in range(self.degree.max(initial=0)):
            atom_idx = np.flatnonzero(self.degree > i)
            next_codes[atom_idx] = _hash_combine(
                next_codes[atom_idx], nbr_hashes[self.first_step[atom_idx] + i]
            )
        return next_codes

    def _covers(self) -> Iterator[np.ndarray]:
        """For each radius from 1, yield a hash of each atom environment's bond set: the sum of 64-bit bond hashes."""
        atom_count = len(self.owner)
        bond_keys = np.minimum(self.source, self.target) * atom_count + np.maximum(
            self.source, self.target
        )
        _, edge_to_bond = np.unique(bond_keys, return_inverse=True)
        centres = frontier = np.arange(atom_count)
        for _ in range(FINGERPRINT_RADIUS):
            frontier_idx, edges = self._steps_from(frontier)
            centres = centres[frontier_idx]
            frontier = self.target[edges]
            env_centres, env_bonds = _distinct_pairs(centres, edge_to_bond[edges])
            bond_set_hashes = np.zeros(atom_count, np.uint64)
            np.add.at(bond_set_hashes, env_centres, _hash64(env_bonds))
            yield bond_set_hashes

    @cached_property
    def paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (molecule, hash) for each non-backtracking walk and each charged or isotope-labelled atom.

        A walk is identified by its elements, its bond types and whether it is closed. A molecule contains
        every walk of its substructures, so screening on these hashes produces no false negatives.
        """
        labels = _hash64(self.element)
        atom_features = [(self.owner, _path_hash(labels, True))]
        for salt, values in enumerate((self.charge, self.isotope), 1):
            atom_idx = np.flatnonzero(values)
            property_labels = labels[atom_idx] + _hash64(values[atom_idx]) * np.uint64(
                salt
            )
            atom_features.append(
                (self.owner[atom_idx], _path_hash(property_labels, True))
            )
        return _distinct_pairs(
            *map(np.concatenate, zip(*atom_features, *self._walks(labels)))
        )

    def _walks(self, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (molecule, hash) arrays for each walk length, using the smaller of the forward and backward hashes."""
        prev_edges, next_edges = self._steps_from(self.target)
        next_edges = next_edges[self.target[next_edges] != self.source[prev_edges]]
        next_counts = self.degree[self.target] - 1
        next_offsets = np.cumsum(next_counts) - next_counts

        bond_labels = _hash64(-self.bond_type)
        source_labels = labels[self.source]
        target_labels = labels[self.target]
        edge_forward = _hash64(
            bond_labels + source_labels + target_labels * _GOLDEN_RATIO_64
        )
        edge_backward = _hash64(
            bond_labels + target_labels + source_labels * _GOLDEN_RATIO_64
        )
        starts = self.source
        edges = np.arange(len(self.source))
        weight = np.ones(1, np.uint64)
        forward, backward = edge_forward, edge_backward
        for length in range(1, MAX_SCREEN_PATH_LENGTH + 1):
            if length > 1:
                walk_idx, next_idx = _expand_ranges(
                    next_offsets[edges], next_counts[edges]
                )
                starts = starts[walk_idx]
                edges = next_edges[next_idx]
                weight = weight * _GOLDEN_RATIO_64
                forward = forward[walk_idx] * _GOLDEN_RATIO_64 + edge_forward[edges]
                backward = backward[walk_idx] + edge_backward[edges] * weight
            ends = self.target[edges]
            canonical = np.flatnonzero(starts <= ends)
            is_ring = (starts == ends)[canonical]
            yield self.owner[starts[canonical]], _path_hash(
                np.minimum(forward, backward)[canonical] + is_ring, is_ring
            )

    @property
    def indexed_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``paths`` used as join keys. Selection depends only on the path itself, so no match is lost."""
        mol_indices, hashes = self.paths
        is_indexed = hashes < 1 << _INDEXED_PATH_BITS
        return mol_indices[is_indexed], hashes[is_indexed]

    def as_lists(
        self, pairs: tuple[np.ndarray, np.ndarray], dtype: type
    ) -> pa.ListArray:
        """Group sorted (molecule, value) pairs into one ascending list per molecule."""
        mol_indices, values = pairs
        offsets = np.searchsorted(mol_indices, np.arange(self.size + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values.astype(dtype))

    def as_words(self, pairs: tuple[np.ndarray, np.ndarray]) -> pa.ListArray:
        """Fold (molecule, value) pairs into one bit vector per molecule, packed as 64-bit words."""
        mol_indices, values = pairs
        dense = np.zeros((self.size, FINGERPRINT_BITS), np.bool_)
        dense[mol_indices, values % FINGERPRINT_BITS] = True
        words = np.packbits(dense, bitorder="little").view("<i8")
        return pa.ListArray.from_arrays(
            np.arange(self.size + 1, dtype=np.int32) * FINGERPRINT_WORDS, words
        )

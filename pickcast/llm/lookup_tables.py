"""Vectorized invertible Bloom lookup tables, or IBLTs (Goodrich and Mitzenmacher, 2011).

Each table has three subtables of equal width, and a 64-bit digest is inserted into one cell of each. A cell stores
three fields modulo 2**64: the count, the sum of digests and the sum of their checksums. Tables are stored in arrays of
shape ``(field, table, subtable, cell)``, so subtracting two arrays cancels the digests they have in common.
"""

from typing import NamedTuple

import numpy as np

FIELDS_PER_CELL = 3
NUM_SUBTABLES = 3


class Digests(NamedTuple):
    """Parallel arrays of table indices (``owner``) and digests (``value``)."""

    owner: np.ndarray
    value: np.ndarray

    def where(self, selector: np.ndarray) -> "Digests":
        """Select digests by boolean mask or index array."""
        return Digests(self.owner[selector], self.value[selector])

    def of(self, table_indices: np.ndarray) -> "Digests":
        """Select the digests of the given tables and reindex those tables from 0. Indices must be sorted ascending."""
        selected = self.where(np.isin(self.owner, table_indices))
        return Digests(np.searchsorted(table_indices, selected.owner), selected.value)

    @staticmethod
    def joined(parts: list["Digests"]) -> "Digests":
        """Concatenate multiple digest collections."""
        return Digests(*map(np.concatenate, zip(*parts)))


def build_tables(digests: Digests, num_tables: int, width: int) -> np.ndarray:
    """Build ``num_tables`` tables of ``NUM_SUBTABLES * width`` cells each from the digests."""
    cells = np.zeros((FIELDS_PER_CELL, num_tables, NUM_SUBTABLES, width), np.uint64)
    _apply(np.add, cells, digests)
    return cells


def peel(cells: np.ndarray) -> tuple[Digests, Digests, np.ndarray]:
    """Decode table differences in place by removing digests from pure (single-digest) cells until none remain.

    Returns the digests found only in the left tables, those found only in the right tables, and a mask of fully
    decoded tables. Tables that are too small to decode their difference contribute no digests.
    """
    digests_by_side: tuple[list[Digests], list[Digests]] = [], []
    # Each pass that makes progress permanently empties a cell, so the cell count bounds the number of passes.
    for _ in range(NUM_SUBTABLES * cells.shape[-1]):
        num_peeled = 0
        for peeled in digests_by_side:
            for subtable in range(NUM_SUBTABLES):
                peeled.append(_find_pure_cell_digests(cells, subtable))
                _apply(np.subtract, cells, peeled[-1])
                num_peeled += len(peeled[-1].value)
            np.negative(cells, out=cells)
        if not num_peeled:
            break
    is_decoded = ~cells.any(axis=(0, 2, 3))
    only_left, only_right = map(Digests.joined, digests_by_side)
    return (
        only_left.where(is_decoded[only_left.owner]),
        only_right.where(is_decoded[only_right.owner]),
        is_decoded,
    )


def _find_pure_cell_digests(cells: np.ndarray, subtable: int) -> Digests:
    counts, digest_sums, checksums = cells[:, :, subtable]
    candidates = np.nonzero(counts == 1)
    return Digests(candidates[0], digest_sums[candidates]).where(
        checksums[candidates] == _splitmix64(digest_sums[candidates], NUM_SUBTABLES)
    )


def _apply(operation: np.ufunc, cells: np.ndarray, digests: Digests) -> None:
    width = cells.shape[-1]
    deltas = (
        np.ones_like(digests.value),
        digests.value,
        _splitmix64(digests.value, NUM_SUBTABLES),
    )
    for subtable in range(NUM_SUBTABLES):
        cell_indices = (digests.owner * NUM_SUBTABLES + subtable) * width + (
            _splitmix64(digests.value, subtable) % width
        ).astype(np.int64)
        for field, delta in zip(cells, deltas):
            operation.at(field.reshape(-1), cell_indices, delta)


def _splitmix64(values: np.ndarray, salt: int) -> np.ndarray:
    """Hash salted values with the SplitMix64 finalizer, using its published constants."""
    values = values + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

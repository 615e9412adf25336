"""Locality-sensitive hashing (LSH) with 2-stable projections (Datar et al., 2004) and multi-probing (Lv et al., 2007).

These hashes tend to collide for points that are close in Euclidean distance. To support maximum inner product search,
indexed vectors are scaled into the unit ball and augmented with one coordinate to reach unit norm, while queries are
normalized and zero-padded. The nearest neighbor then has the largest inner product (Neyshabur and Srebro, 2015).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np


@dataclass(frozen=True)
class StableHashes:
    """LSH functions that map a vector to slot ``floor(direction . point / width + shift)`` per table and direction.

    Each table's slots are combined into one 64-bit bucket ID by a sum weighted with random ``multipliers``, so moving
    to an adjacent slot adds or subtracts that direction's multiplier.
    """

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    perturbations: np.ndarray
    largest_norm: float
    width: float = 1.0

    @staticmethod
    def draw(
        dimension: int,
        largest_norm: float,
        tables: int,
        hashes: int,
        probes: int,
        seed: int,
    ) -> "StableHashes":
        """Sample random hash functions for vectors of the given dimension with norm at most ``largest_norm``."""
        rng = np.random.default_rng(seed)
        probe_sets = list(islice(perturbation_sets(hashes), probes))
        return StableHashes(
            directions=rng.normal(size=(tables, dimension + 1, hashes)),
            shifts=rng.random((tables, hashes)),
            multipliers=rng.integers(-(2**63), 2**63, (tables, hashes)),
            perturbations=np.array(
                [
                    [boundary in boundaries for boundaries in probe_sets]
                    for boundary in range(2 * hashes)
                ],
                np.int64,
            ),
            largest_norm=largest_norm,
        )

    @property
    def tables(self) -> range:
        """The hash table indices."""
        return range(len(self.directions))

    def buckets(self, table: int, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector in the given table."""
        scaled = vectors / self.largest_norm
        points = np.column_stack(
            (scaled, np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1))))
        )
        return (
            np.floor(self._project(table, points)).astype(np.int64)
            @ self.multipliers[table]
        )

    def probes(self, table: int, queries: np.ndarray) -> np.ndarray:
        """Return one row of buckets to probe per query: its own, then those across the nearest slot boundaries."""
        points = np.column_stack(
            (
                queries / np.linalg.norm(queries, axis=1, keepdims=True),
                np.zeros(len(queries)),
            )
        )
        slots, slot_offsets = np.divmod(self._project(table, points), 1)
        nearest_boundaries = np.argsort(
            np.hstack((slot_offsets, 1 - slot_offsets)), axis=1, kind="stable"
        )
        bucket_deltas = np.concatenate(
            (-self.multipliers[table], self.multipliers[table])
        )[nearest_boundaries]
        return (slots.astype(np.int64) @ self.multipliers[table])[
            :, None
        ] + bucket_deltas @ self.perturbations

    def _project(self, table: int, points: np.ndarray) -> np.ndarray:
        return points @ self.directions[table] / self.width + self.shifts[table]


def perturbation_sets(hashes: int) -> Iterator[tuple[int, ...]]:
    """Yield sets of slot boundaries to cross, by increasing expected squared distance (decreasing success probability).

    Boundary 0 is nearest to the query, and boundary ``2 * hashes - 1`` is the opposite boundary of the same slot. No set
    crosses both boundaries of a slot.
    """
    rank = np.arange(1, hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.concatenate(
        (near_costs, (1 - rank / (hashes + 1) + near_costs)[::-1])
    ).tolist()
    yield ()
    heap = [(costs[0], (0,))]
    while heap:
        cost, boundaries = heapq.heappop(heap)
        if (next_boundary := boundaries[-1] + 1) < len(costs):
            heapq.heappush(
                heap,
                (
                    cost - costs[boundaries[-1]] + costs[next_boundary],
                    (*boundaries[:-1], next_boundary),
                ),
            )
            heapq.heappush(
                heap, (cost + costs[next_boundary], (*boundaries, next_boundary))
            )
        if not any(len(costs) - 1 - boundary in boundaries for boundary in boundaries):
            yield boundaries

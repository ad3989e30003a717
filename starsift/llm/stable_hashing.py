"""LSH with Gaussian projections (Datar et al., 2004) and query-directed probing (Lv et al., 2007)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np


@dataclass(frozen=True)
class StableHashes:
    """A set of ``tables`` hash tables, each quantizing ``projections`` random projections into slots of ``width``.

    A query probes a total of ``probes`` buckets across all tables.
    """

    dimension: int
    width: float = 1.0
    tables: int = 32
    projections: int = 16
    probes: int = 4096
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Buckets of different tables have different keys."""
        return self._keys(self._positions(vectors))

    def probed_buckets(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's probe sequence, starting with the buckets most likely to contain a neighbour.

        A perturbation moves some projections into an adjacent slot. The probability of finding a neighbour there
        decreases with the sum of squared distances from the query to the slot boundaries crossed.
        """
        positions = self._positions(queries)
        slot_fractions = positions - np.floor(positions)
        distances = np.concatenate([slot_fractions, 1 - slot_fractions], axis=2)
        boundary_order = np.argsort(distances, axis=2)
        multipliers = self._random[2]
        key_deltas = np.take_along_axis(
            np.concatenate([-multipliers, multipliers], axis=1)[None],
            boundary_order,
            axis=2,
        )

        perturbations = _perturbations(
            self.projections, 2 * -(-self.probes // self.tables)
        )
        costs = (
            np.take_along_axis(distances, boundary_order, axis=2) ** 2 @ perturbations
        ).reshape(len(queries), -1)
        keys = self._keys(positions)[:, :, None] + (key_deltas @ perturbations).astype(
            np.int64
        ).astype(np.int32)
        return np.take_along_axis(
            keys.reshape(costs.shape),
            np.argsort(costs, axis=1)[:, : self.probes],
            axis=1,
        )

    @cached_property
    def _random(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The projection directions and offsets, and the multipliers and per-table salts that hash slots into keys."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        directions = rng.standard_normal(
            (self.dimension, self.tables * self.projections)
        )
        return (
            directions,
            rng.random(shape),
            rng.integers(2**32, size=shape),
            rng.integers(2**32, size=self.tables),
        )

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        directions, offsets, _, _ = self._random
        return (
            np.clip(vectors @ directions / self.width, -(2.0**62), 2.0**62).reshape(
                -1, *offsets.shape
            )
            + offsets
        )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Compute bucket keys. They are linear in the slots modulo 2**32, so a perturbation just adds a delta."""
        _, _, multipliers, salts = self._random
        return (
            (np.floor(positions).astype(np.int64) * multipliers).sum(axis=2) + salts
        ).astype(np.int32)


@cache
def _perturbations(projections: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets with the lowest expected cost, as 0/1 columns over slot boundaries.

    Boundaries are numbered nearest first, so ``j`` and ``2 * projections - 1 - j`` are the two sides of one slot.
    """
    n_boundaries = 2 * projections
    ranks = np.arange(1, projections + 1)
    mean = ranks / (2 * (projections + 1))
    mean_square = ranks * (ranks + 1) / (4 * (projections + 1) * (projections + 2))
    expected_costs = np.concatenate([mean_square, (1 - 2 * mean + mean_square)[::-1]])
    valid_sets = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(valid_sets) < count:
        _, perturbation = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in perturbation for boundary in perturbation
        ):
            valid_sets.append(perturbation)
        if (next_boundary := perturbation[-1] + 1) < n_boundaries:
            for successor in (
                (*perturbation[:-1], next_boundary),
                (*perturbation, next_boundary),
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in perturbation for perturbation in valid_sets]
            for boundary in range(n_boundaries)
        ],
        float,
    )

"""p-stable LSH for Euclidean distance (Datar et al., 2004), with query-directed multi-probing.

Each table hashes a vector by quantizing several Gaussian projections into slots. A near neighbour
in a different bucket most likely crossed the closest slot boundaries, so buckets are probed in
order of the sum of squared distances to the crossed boundaries (Lv et al., 2007).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_MAX_PROJECTIONS = 24
_SLOT_WIDTH = (
    4.0  # As a multiple of the distance from a vector to its k-th nearest neighbour.
)


@dataclass(frozen=True)
class HashTables:
    """Per-table LSH projections and offsets, in units of slot width, and the number of probes."""

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    n_probes: int

    @classmethod
    def draw(
        cls,
        dimension: int,
        n_tables: int,
        n_projections: int,
        width: float,
        n_probes: int,
        seed: int,
    ) -> HashTables:
        """Generate random hash tables with the given slot width."""
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_projections)
        directions = rng.standard_normal((dimension, *shape)) / width
        multipliers = rng.integers(-(2**63), 2**63, n_projections) | 1
        return cls(directions, rng.random(shape), multipliers, n_probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return np.floor(self._positions(vectors)).astype(np.int64) @ self.multipliers

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table: its own, then the most likely others.

        Perturbing a projection never lowers a score, so pruning to the best `n_probes` after each
        projection still gives the best probes overall.
        """
        slot_fractions = self._positions(vectors) % 1
        keys = self.buckets(vectors)[..., None]
        scores = np.zeros(keys.shape)
        for i, multiplier in enumerate(self.multipliers):
            lower_dist = slot_fractions[..., i, None]
            keys = np.concatenate([keys, keys - multiplier, keys + multiplier], axis=-1)
            scores = np.concatenate(
                [scores, scores + lower_dist**2, scores + (1 - lower_dist) ** 2],
                axis=-1,
            )
            best = np.argsort(scores, axis=-1, kind="stable")[..., : self.n_probes]
            keys = np.take_along_axis(keys, best, -1)
            scores = np.take_along_axis(scores, best, -1)
        return keys

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        positions = np.tensordot(vectors, self.directions, 1) + self.offsets
        return np.clip(np.nan_to_num(positions), -(2.0**62), 2.0**62)


def tune_hash_tables(
    samples: np.ndarray,
    neighbours: np.ndarray,
    target_recall: float,
    n_tables: int,
    max_probes: int,
    seed: int,
) -> HashTables:
    """Return the most selective tables, with the fewest probes, that reach `target_recall`.

    `neighbours` holds the ground-truth nearest neighbours of each sample.
    """
    radii = np.linalg.norm(neighbours - samples[:, None], axis=2).max(axis=1)
    radius = np.quantile(radii[radii > 0], 0.9) if radii.any() else 1.0
    dimension = samples.shape[1]
    width = _SLOT_WIDTH * radius
    for n_projections in range(_MAX_PROJECTIONS, -1, -1):
        tables = HashTables.draw(
            dimension, n_tables, n_projections, width, max_probes, seed
        )
        hits = tables.buckets(neighbours)[..., None] == tables.probes(samples)[:, None]
        cumulative_recall = np.logical_or.accumulate(hits.any(axis=2), axis=2).mean(
            axis=(0, 1)
        )
        if cumulative_recall[-1] >= target_recall:
            return replace(
                tables, n_probes=int(np.argmax(cumulative_recall >= target_recall)) + 1
            )
    raise ValueError("recall cannot exceed 1")

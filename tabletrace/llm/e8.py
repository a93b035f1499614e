"""Locality-sensitive hashing with the E8 lattice, the densest sphere packing in eight dimensions.

Its Voronoi cells are more spherical than cubes, so at equal volume they split fewer close pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest lattice vectors: the offsets from any cell to its adjacent cells.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Measured on pairs exactly at the threshold: at this ratio of cell width to pair distance, one
# table of three lattices has 10% recall. Each additional lattice retains 30% of those matches
# and 1 in 200 random collisions.
_WIDTH_PER_DISTANCE = 4.7
_FINDS_KEPT, _CHANCE_KEPT = 0.3, 1 / 200
_VECTORS_FOR_THREE_LATTICES = 10**7


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest lattice point to each row (Conway and Sloane, 1982)."""
    integer = _nearest_even_sum_points(points)
    half_integer = _nearest_even_sum_points(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(axis=1) <= np.square(
        points - half_integer
    ).sum(axis=1)
    return np.where(use_integer[:, None], integer, half_integer)


def _nearest_even_sum_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest integer points with an even coordinate sum.

    If a sum is odd, the coordinate with the largest rounding error is rounded the other way.
    """
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_axes = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_axes] += np.copysign(
        1, errors[np.arange(len(odd_rows)), max_error_axes]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH for unit vectors.

    Each table randomly projects a vector onto `n_lattices` copies of E8 scaled by `width`. The
    nearest lattice points identify its primary cell, and the `n_probes` next nearest are probed too.
    """

    width: float
    n_lattices: int = 3
    n_tables: int = 32
    n_probes: int = 3
    seed: int = 0

    @classmethod
    def tuned(cls, min_cosine: float, n_vectors: int) -> LatticeHash:
        """Return settings with about 96% recall at `min_cosine`, and higher recall for closer pairs.

        Key length grows with `n_vectors` to bound the number of random collisions per vector.
        """
        size_ratio = max(n_vectors / _VECTORS_FOR_THREE_LATTICES, 1)
        extra_lattices = math.ceil(math.log(size_ratio, 1 / _CHANCE_KEPT))
        return cls(
            width=_WIDTH_PER_DISTANCE * math.sqrt(2 - 2 * min_cosine),
            n_lattices=cls.n_lattices + extra_lattices,
            n_tables=round(cls.n_tables / _FINDS_KEPT**extra_lattices),
        )

    def cells(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's 64-bit cell keys per table: the primary cell first, then the probes."""
        n_vectors, n_dimensions = unit_vectors.shape
        n_axes = 8 * self.n_lattices
        padded_dim = max(n_dimensions, n_axes)
        for table in range(self.n_tables):
            rng = np.random.default_rng([self.seed, table, n_dimensions])
            axes = np.linalg.qr(rng.normal(size=(padded_dim, n_axes)))[0][:n_dimensions]
            points = unit_vectors @ (
                axes * math.sqrt(padded_dim) / self.width
            ) + rng.uniform(0, 2, n_axes)
            quantized = nearest_points(points.reshape(-1, 8)).reshape(points.shape)

            # Keys are linear in the lattice point, so a neighbour's key takes a single addition.
            coefficients = rng.integers(1 << 63, size=n_axes)
            keys = [(2 * quantized).astype(np.int64) @ coefficients]
            key_deltas = (
                coefficients.reshape(-1, 8) @ (2 * ROOTS).astype(np.int64).T
            ).ravel()
            probe_scores = ((points - quantized).reshape(-1, 8) @ ROOTS.T).reshape(
                n_vectors, -1
            )
            for _ in range(self.n_probes):
                nearest = probe_scores.argmax(axis=1)
                probe_scores[np.arange(n_vectors), nearest] = -np.inf
                keys.append(keys[0] + key_deltas[nearest])
            yield np.stack(keys, axis=1)

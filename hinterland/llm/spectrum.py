"""The eigendecomposition of a scatter matrix that grows by rank-one updates.

Adding v v^T to a matrix with known eigenvalues d and eigenvectors U moves the
eigenvalues to the roots of a secular equation, 1 + sum z_i^2 / (d_i - x) = 0
with z = U^T v. Entries of z that are next to zero, and all but one entry of
equal eigenvalues, are deflated: their eigenpairs stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps
BISECTIONS = 110


@dataclass(frozen=True)
class Spectrum:
    """Count, mean and scatter (vectors @ diag(values) @ vectors.T) of some rows; values ascend."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """The spectrum after more rows.

        The rows' triangular factor has the same scatter in no more rows than
        there are columns, so a block costs that many updates.
        """
        if not len(rows):
            return self
        mean = rows.mean(axis=0)
        return self._with(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merged(self, other: Spectrum) -> Spectrum:
        """The spectrum of both sets of rows: one update for each eigenpair of the other."""
        return self._with(other.count, other.mean, (other.vectors * np.sqrt(other.values)).T)

    def _with(self, count: int, mean: np.ndarray, directions: np.ndarray) -> Spectrum:
        total = self.count + count
        if not count:
            return self
        # Scatter around two means exceeds that around the common one by this last direction.
        shift = (mean - self.mean) * np.sqrt(self.count * count / total)
        values, vectors = self.values, self.vectors
        for direction in [*directions, shift]:
            values, vectors = rank_one_update(values, vectors, direction)
        return Spectrum(total, self.mean + (mean - self.mean) * (count / total), values, vectors)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, direction: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after adding direction direction^T."""
    z = vectors.T @ direction
    size = np.linalg.norm(z)
    tolerance = 8 * EPSILON * max(values[-1], size * size)
    if size * size <= tolerance * EPSILON:
        return values, vectors
    vectors = vectors.copy()
    for start, end in _runs_of_equals(values, tolerance):
        _gather(z[start:end], vectors[:, start:end])
    moving = np.flatnonzero(np.abs(z) * size > tolerance)
    if not len(moving):
        return values, vectors
    roots, turned = _solve(values[moving], z[moving])
    values = values.copy()
    values[moving] = roots
    vectors[:, moving] = vectors[:, moving] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _runs_of_equals(values: np.ndarray, tolerance: float) -> list[tuple[int, int]]:
    apart = np.flatnonzero(np.diff(values) > tolerance) + 1
    bounds = [0, *apart.tolist(), len(values)]
    return [(a, b) for a, b in zip(bounds, bounds[1:]) if b - a > 1]


def _gather(z: np.ndarray, vectors: np.ndarray) -> None:
    """Reflect eigenvectors of one eigenvalue so that only the last meets the direction (in place)."""
    length = np.linalg.norm(z)
    mirror = z.copy()
    mirror[-1] += np.copysign(length, z[-1])
    norm = mirror @ mirror
    if norm == 0:
        return
    vectors -= np.outer(vectors @ mirror, mirror * (2 / norm))
    last = -np.copysign(length, z[-1])
    z[:] = 0
    z[-1] = last


def _solve(poles: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of the secular equation, one above each pole, and the eigenvectors in the old basis.

    Every root is held as its distance from the nearer pole, which keeps the
    differences between roots and poles exact enough for orthogonal vectors.
    """
    weights = z * z
    gaps = np.diff(poles, append=poles[-1] + weights.sum())

    def secular(origin: np.ndarray, offset: np.ndarray) -> np.ndarray:
        return 1 + (weights[:, None] / ((poles[:, None] - origin) - offset)).sum(axis=0)

    # The function rises between two poles: its sign half way tells which is nearer.
    from_left = secular(poles, gaps / 2) >= 0
    from_left[-1] = True
    origin = np.where(from_left, poles, np.append(poles[1:], 0))
    low, high = np.where(from_left, 0.0, -gaps / 2), np.where(from_left, gaps / 2, 0.0)
    high[-1] = gaps[-1]
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            below = secular(origin, middle) < 0
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    offset = np.where(from_left, high, low)
    # distance[i, j]: root j minus pole i.
    distance = offset - (poles[:, None] - origin)
    between = poles - poles[:, None]
    np.fill_diagonal(between, 1.0)
    # The direction for which these roots are exact; it differs from z by rounding only.
    exact = np.copysign(np.sqrt(np.abs(np.prod(distance / between, axis=1))), z)
    turned = exact[:, None] / distance
    return origin + offset, turned / np.linalg.norm(turned, axis=0)

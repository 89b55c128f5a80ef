"""Eigendecompositions kept up to date by rank-one updates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps


def _roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Differences ``poles[j] - root[i]`` for the roots of 1 + sum(weights / (poles - x)) = 0.

    Poles ascend and weights are positive, so each root lies between a pole and
    the next.  It is sought as the distance to the nearer one, where it can be
    told apart from it, by steps of a rational model inside a shrinking bracket.
    """
    n = len(poles)
    after = np.append(poles[1:], poles[-1] + weights.sum() * (1 + 4 * EPS))
    gap = after - poles
    below = np.tri(n, dtype=bool)
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(1)
    right = (middle < 0) & (np.arange(n) < n - 1)
    apart = poles - np.where(right, after, poles)[:, None]
    low, high = np.where(right, -gap / 2, 0.0), np.where(right, 0.0, gap / 2)
    if middle[-1] < 0:
        low[-1], high[-1] = gap[-1] / 2, gap[-1]
    x = (low + high) / 2
    here, there = np.where(right, -gap, 0.0), np.where(right, 0.0, gap)
    for _ in range(80):
        distance = apart - x[:, None]
        terms = weights / distance
        slopes = terms / distance
        value = 1 + terms.sum(1)
        done = np.abs(value) <= 8 * EPS * (1 + np.abs(terms).sum(1))
        if done.all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slope, slope_below = slopes.sum(1), np.where(below, slopes, 0).sum(1)
        a, b = here - x, there - x
        c = value - a * slope_below - b * (slope - slope_below)
        p, q = (a + b) * value - a * b * slope, a * b * value
        root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(p > 0, 2 * q / (p + root), (p - root) / (2 * c))
            step[-1] = a[-1] + a[-1] ** 2 * slope[-1] / c[-1]
        new = x + step
        x = np.where(done, x, np.where((new > low) & (new < high), new, (low + high) / 2))
    return apart - x[:, None]


def _updated(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors (columns) after adding the square of ``row``."""
    z = row @ vectors
    size = z @ z
    if size == 0:
        return values, vectors
    least = 8 * EPS * max(values[-1], size)
    # Equal eigenvalues leave their vectors free to turn, until one of them takes the whole share.
    for i in np.flatnonzero(np.diff(values) <= least):
        r = np.hypot(z[i], z[i + 1])
        if r:
            c, s = z[i + 1] / r, z[i] / r
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, r
    moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > least)
    if not len(moved):
        return values, vectors
    poles, share = values[moved], z[moved]
    distance = _roots(poles, share**2)
    # The weights for which these roots are exact give eigenvectors at right angles.
    apart = poles[:, None] - poles
    np.fill_diagonal(apart, 1)
    ratio = -distance.T / np.where(np.eye(len(poles), dtype=bool), 1, apart.T).T
    exact = np.sqrt(np.abs(ratio.prod(1)))
    turn = np.copysign(exact, share) / distance
    turn /= np.sqrt((turn**2).sum(1, keepdims=True))
    new, out = values.copy(), vectors.copy()
    new[moved] = poles - np.diag(distance)
    out[:, moved] = vectors[:, moved] @ turn.T
    order = np.argsort(new, kind="stable")
    return new[order], out[:, order]


@dataclass
class Spectrum:
    """The number, mean and scatter of vectors; the scatter by its eigenvalues and eigenvectors."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def empty(size: int) -> Spectrum:
        return Spectrum(0, np.zeros(size), np.zeros(size), np.eye(size))

    def _absorb(self, n: int, mean: np.ndarray, rows: np.ndarray) -> None:
        """Add ``n`` vectors whose scatter around their ``mean`` is the sum of the rows' squares."""
        shift = (mean - self.mean) * np.sqrt(self.n * n / (self.n + n))
        for row in (*rows, shift):
            self.values, self.vectors = _updated(self.values, self.vectors, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def add(self, block: np.ndarray) -> None:
        """Add vectors, one a row.  A tall block has the scatter of its triangular factor, which has fewer rows."""
        mean = block.mean(0)
        centred = block - mean
        self._absorb(len(block), mean, np.linalg.qr(centred, "r") if len(block) > block.shape[1] else centred)

    def merge(self, other: Spectrum) -> None:
        if other.n:
            self._absorb(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)

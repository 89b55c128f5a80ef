"""Cells of the E8 lattice for vectors, so that near vectors meet in a cell.

A table projects unit vectors at random onto a few groups of eight directions
and rounds each group to the nearest point of E8.  A vector belongs to its own
cell and to the neighbouring cells that it lies closest to.
"""

from __future__ import annotations

import itertools

import numpy as np

TABLES = 8
#: Lattice points in a cell's key; each more makes cells smaller by the same factor.
POINTS = 2
#: Neighbouring cells that a vector belongs to besides its own.
PROBES = 1
#: Cell width of the projection, in distances at which vectors are to meet.
WIDTH = 0.95


def _shortest() -> np.ndarray:
    """The 240 shortest vectors of E8: the steps to a cell's neighbours."""
    pairs = [[(i, a), (j, b)] for i, j in itertools.combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    whole = np.zeros((len(pairs), 8))
    for row, pair in zip(whole, pairs):
        for i, sign in pair:
            row[i] = sign
    halves = np.array([s for s in itertools.product((-0.5, 0.5), repeat=8) if sum(s) % 2 == 0])
    return np.concatenate([whole, halves])


_STEPS = _shortest()


def _even(x: np.ndarray) -> np.ndarray:
    """The nearest whole numbers with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(1) % 2 != 0)
    off = x[odd] - near[odd]
    worst = np.abs(off).argmax(1)
    near[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row of eight numbers."""
    whole, halves = _even(x), _even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - halves) ** 2).sum(1)
    return np.where(closer[:, None], whole, halves)


class Cells:
    """The tables for vectors of ``size`` numbers, of which those ``distance`` apart shall meet."""

    def __init__(self, size: int, distance: float):
        random = np.random.default_rng(8)
        width = 8 * POINTS * TABLES
        turns = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-width // size))]
        self.directions = np.concatenate(turns, 1)[:, :width] * (WIDTH * np.sqrt(size / 64) / distance)
        self.shift = random.uniform(0, 1, width)
        self.factors = random.integers(1, 2**62, (TABLES, 8 * POINTS)) * 2 + 1

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Keys of each vector's cells: rows by vectors, columns by table and then by closeness."""
        at = units @ self.directions + self.shift
        out = np.empty((len(units), TABLES, 1 + PROBES), np.int64)
        for table in range(TABLES):
            parts = at[:, table * 8 * POINTS : (table + 1) * 8 * POINTS].reshape(-1, 8)
            points = nearest(parts)
            gains = ((parts - points) @ _STEPS.T).reshape(len(units), -1)
            best = np.argsort(-gains, 1, kind="stable")[:, :PROBES]
            cells = np.repeat(points.reshape(len(units), 1, -1), 1 + PROBES, 1)
            for probe in range(PROBES):
                part, step = np.divmod(best[:, probe], len(_STEPS))
                for i in range(8):
                    cells[np.arange(len(units)), 1 + probe, part * 8 + i] += _STEPS[step, i]
            with np.errstate(over="ignore"):
                out[:, table] = ((2 * cells).astype(np.int64) * self.factors[table]).sum(2) * 0x2545F4914F6CDD1D + table
        return out.reshape(len(units), -1)

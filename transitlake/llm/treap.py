"""A grid of numbers as a compressed quadtree whose cells know their largest number.

The nodes of all levels lie one after the other.  A node has a mask of its four
quarters that hold anything, the place of its first child and a bound on the
numbers below it; bounds are kept as one of 255 steps, rounded up.
"""

from __future__ import annotations

import numpy as np

_BITS = np.array([bin(x).count("1") for x in range(16)], np.int64)


def _spread(x: np.ndarray) -> np.ndarray:
    """Each bit of a 32-bit number moved to an even place."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class Treap:
    """Positive numbers at distinct places of a grid of ``2**depth`` rows and columns."""

    def __init__(self, depth: int, masks: np.ndarray, steps: np.ndarray, leaves: np.ndarray):
        self.depth, self.masks, self.steps, self.leaves = depth, masks, steps, leaves
        self.inner = len(masks)
        self.first = 1 + np.cumsum(_BITS[masks]) - _BITS[masks]
        #: The bounds of the 255 steps, and of empty cells at the end.
        self.bounds = -(-(np.arange(1, 256) * int(leaves.max(initial=0))) // 255)
        self.tops = np.concatenate([self.bounds[steps], leaves.astype(np.int64), [0]])

    @staticmethod
    def build(rows: np.ndarray, columns: np.ndarray, numbers: np.ndarray) -> Treap:
        depth = int(max(rows.max(), columns.max(), 1)).bit_length()
        codes = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(codes)
        codes, tops = codes[order], numbers[order].astype(np.int64)
        leaves, largest = tops.astype(np.uint32), int(tops.max())
        masks, steps = [], []
        for _ in range(depth):
            parents = codes >> np.uint64(2)
            starts = np.flatnonzero(np.append(True, parents[1:] != parents[:-1]))
            masks.append(np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), starts))
            codes, tops = parents[starts], np.maximum.reduceat(tops, starts)
            steps.append((-(-tops * 255 // largest) - 1).astype(np.uint8))
        return Treap(depth, np.concatenate(masks[::-1]), np.concatenate(steps[::-1]), leaves)

    def children(self, nodes: np.ndarray, row_bits: np.ndarray, column_bit: int) -> np.ndarray:
        """The quarter of each node that the bits name; -1 if it is empty, as for an empty node."""
        quarter = 2 * row_bits + column_bit
        mask = np.where(nodes >= 0, self.masks[nodes], 0)
        return np.where(mask >> quarter & 1, self.first[nodes] + _BITS[mask & ((1 << quarter) - 1)], -1)


def best_columns(treap: Treap, rows: np.ndarray, weights: np.ndarray, count: int, least: int = 1, width: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """The columns whose weighted sum over ``rows`` is highest, and the sums, highest first and then by column.

    Up to ``count`` columns with ``least`` or more.  The rows' paths go down
    together; of all column ranges still open, those with the highest bounds are
    split next, ``width`` at a time, until no bound can reach the result.
    """
    nodes = np.zeros((1, len(rows)), np.int64)
    level, column, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), treap.tops[nodes] @ weights
    found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(bound):
        if len(bound) > width:
            split = np.argpartition(-bound, width)
            now, later = split[:width], split[width:]
        else:
            now, later = np.arange(len(bound)), np.zeros(0, np.int64)
        row_bits = rows >> (treap.depth - 1 - level[now])[:, None] & 1
        new = [np.concatenate([treap.children(nodes[now], row_bits, bit) for bit in (0, 1)])]
        new += [np.tile(level[now] + 1, 2), np.concatenate([2 * column[now], 2 * column[now] + 1]), treap.tops[new[0]] @ weights]
        ends = (new[1] == treap.depth) & (new[3] >= least)
        if ends.any():
            found, sums = np.concatenate([found, new[2][ends]]), np.concatenate([sums, new[3][ends]])
            best = np.lexsort((found, -sums))[:count]
            found, sums = found[best], sums[best]
            if len(sums) == count:
                least = max(least, int(sums[-1]))
        new_open = (new[1] < treap.depth) & (new[3] >= least)
        old_open = later[bound[later] >= least]
        nodes, level, column, bound = (np.concatenate([a[old_open], b[new_open]]) for a, b in zip((nodes, level, column, bound), new))
    return found, sums

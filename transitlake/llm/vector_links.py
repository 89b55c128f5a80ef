"""Near-duplicate vectors by lattice hashing.

Vectors that share a cell of some table are compared through coarse copies of
one byte a number.  That gives families: no vector has a link outside its own.
Links are then counted on the full vectors within each family.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.graph import components
from transitlake.llm.lattice import Cells
from transitlake.llm.storage import stored
from transitlake.llm.vectors import finite_vectors, matrix

#: Vectors of a family that one task compares with as many others at a time.
FAMILY_ROWS = 8_192
#: Rows of a cell that are compared at a time.
CELL_ROWS = 1_024

CELL_SCHEMA = "key long, vec_id long, coarse binary, radius double"


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _placed(size: int, cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A row for each cell of each vector."""

    def place(batches):
        cells = Cells(size, np.sqrt(2 - 2 * cosine))
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                piece = batch.slice(at, 2_000)
                units = _units(matrix(piece.column("embedding")))
                coarse = np.rint(units * (127 / np.abs(units).max(1, keepdims=True))).astype(np.int8)
                keys = cells.keys(units)
                each = pa.array(np.repeat(np.arange(len(units)), keys.shape[1]))
                yield pa.RecordBatch.from_pydict({
                    "key": keys.ravel(), "vec_id": piece.column("vec_id").take(each),
                    "coarse": pa.array([x.tobytes() for x in coarse], pa.binary()).take(each), "radius": np.zeros(keys.size),
                })

    return place


class _Cell:
    """The leaders of one cell.  Every row met so far is a leader or lies within ``reach`` of one.

    A leader's radius is the angle to its farthest follower.  A row that is
    linked with a follower lies within ``reach`` and that radius of the leader,
    so comparing each row with the leaders alone loses no link.
    """

    def __init__(self, reach: float, follow: bool):
        self.reach, self.follow = reach, follow
        self.least = np.cos(min(np.pi, (2 if follow else 3) * reach))
        self.rows, self.ids, self.radius, self.group = np.zeros((0, 0), np.float32), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, rows: np.ndarray, radius: np.ndarray) -> list[tuple[int, int]]:
        """Take in rows; returns the links that join each with what it belongs to."""
        old = len(self.ids)
        every = np.concatenate([self.rows, rows]) if old else rows
        ids, radius = np.concatenate([self.ids, ids]), np.concatenate([self.radius, radius])
        group = np.concatenate([self.group, np.arange(old, len(ids)) + self.group.max(initial=0) + 1])
        alike = rows @ every.T
        np.fill_diagonal(alike[:, old:], -1)
        leads = np.ones(len(ids), bool)
        links = []
        for i in np.flatnonzero((alike >= self.least).any(1)):
            near = np.flatnonzero(leads[: old + i] & (alike[i, : old + i] >= self.least))
            angles = np.arccos(np.minimum(alike[i, near], 1))
            met = angles <= self.reach + radius[near] + radius[old + i]
            groups, first = np.unique(group[near[met]], return_index=True)
            links += [(int(ids[old + i]), int(ids[j])) for j in near[met][first]]
            if len(groups):
                group[np.isin(group, groups)] = groups[0]
                group[old + i] = groups[0]
            if self.follow and len(near) and angles.min() <= self.reach:
                leader = near[angles.argmin()]
                radius[leader] = max(radius[leader], angles.min())
                leads[old + i] = False
        self.rows, self.ids, self.radius, self.group = every[leads], ids[leads], radius[leads], group[leads]
        return links


def _met(cosine: float, follow: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links (a, b) of rows sorted by key, and the leaders (b is null) of keys that other tasks may hold too."""

    def leaders(key: int, cell: _Cell) -> pa.RecordBatch:
        n = len(cell.ids)
        return pa.RecordBatch.from_pydict({"a": cell.ids, "b": pa.nulls(n, pa.int64()), "key": np.full(n, key), "coarse": pa.array([x.tobytes() for x in cell.rows], pa.binary()), "radius": cell.radius})

    def meet(batches):
        key, cell, first = None, None, True
        for batch in batches:
            if not len(batch):
                continue
            keys, ids, radius = (batch.column(c).to_numpy() for c in ("key", "vec_id", "radius"))
            data = b"".join(batch.column("coarse").to_pylist())
            rows = np.frombuffer(data, np.int8 if follow else np.float32).reshape(len(batch), -1).astype(np.float32)
            rows /= np.sqrt((rows**2).sum(1, keepdims=True))
            links = []
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if keys[start] != key:
                    if cell and first and follow:
                        yield leaders(key, cell)
                    first = cell is None
                    key, cell = keys[start], _Cell(reach, follow)
                for at in range(start, end, CELL_ROWS):
                    to = min(end, at + CELL_ROWS)
                    links += cell.add(ids[at:to], rows[at:to], radius[at:to])
            if links:
                a, b = np.array(links).T
                n = len(a)
                yield pa.RecordBatch.from_pydict({"a": a, "b": b, "key": np.zeros(n, np.int64), "coarse": pa.nulls(n, pa.binary()), "radius": np.zeros(n)})
        if cell and follow:
            yield leaders(key, cell)

    # A coarse copy is off by up to half a step of 1/127 in each number.
    reach = np.arccos(cosine) + 0.06
    return meet


def _counted(cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(vec_id, n_links, root) within each family or pair of its parts."""

    def links(ids, copies, parts, units):
        n, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        crossing = parts.min() != parts.max()
        reached = np.zeros(len(ids), bool)
        for start in range(len(ids)):
            # A search from each row not reached so far; every row is looked at once.
            queue = [] if reached[start] else [start]
            reached[start] = True
            while queue:
                here, queue = np.array(queue[:512]), queue[512:]
                near = units[here] @ units.T >= cosine
                near[np.arange(len(here)), here] = False
                if crossing:
                    near &= parts[here][:, None] != parts
                n[here] = near @ copies
                new = np.flatnonzero(near.any(0) & ~reached)
                reached[new], root[new] = True, start
                queue += new.tolist()
        return pa.RecordBatch.from_pydict({"vec_id": ids, "n_links": n, "root": ids[root]})

    def count(batches):
        family, held = None, []
        for batch in batches:
            if not len(batch):
                continue
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("family", "left", "right"))))
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if keys[start] != family and held:
                    yield links(*map(np.concatenate, zip(*held)))
                    held = []
                family, piece = keys[start], batch.slice(start, end - start)
                held.append((*(piece.column(c).to_numpy() for c in ("vec_id", "copies", "part")), _units(matrix(piece.column("embedding")))))
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    return count


def vector_links(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of ``vectors`` (vec_id, embedding).

    Two vectors are linked if their cosine is ``cosine`` or more.  ``n_links``
    counts the other vectors linked with a row, ``component_id`` is the smallest
    vec_id that links reach and ``kept`` marks that row.  Vectors that are null,
    empty or zero, hold null or non-finite numbers or differ in length from most
    are linked with nothing, and so are rows without a vec_id.  Equal vectors
    are compared once and counted as often as they occur.  Vec_ids should be
    unique: different vectors with one vec_id share their links.  Other columns
    are ignored.

    The cells find a pair at the very threshold in all but about 1 in 1,000
    cases, closer ones always.  Counting takes work that grows with the square
    of a family, dealt over tasks of ``FAMILY_ROWS``.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = finite_vectors(rows.where("vec_id is not null")).where(F.exists("embedding", lambda x: x != 0))
    usable = usable.withColumns({"digest": F.xxhash64("embedding"), "check": F.xxhash64("embedding", F.lit(1))})
    marked = stored(usable, "vectors")
    groups = stored(marked.groupBy("digest", "check").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-groups")
    distinct = marked.join(groups, ["digest", "check"]).where("vec_id = node").dropDuplicates(["digest", "check"]).select("vec_id", "copies", "embedding")
    one = marked.select("embedding").first()
    if one is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    links = "a long, b long, key long, coarse binary, radius double"
    cells = distinct.mapInArrow(_placed(len(one["embedding"]), cosine), CELL_SCHEMA)
    met = stored(cells.repartitionByRange("key", "vec_id").sortWithinPartitions("key", "vec_id").mapInArrow(_met(cosine, True), links), "vector-cells")
    cut = met.where("b is null").select("key", F.col("a").alias("vec_id"), "coarse", "radius").repartition("key").sortWithinPartitions("key", "vec_id")
    near = met.where("b is not null").unionByName(cut.mapInArrow(_met(cosine, False), links)).select("a", "b")
    families = stored(components(near).toDF("vec_id", "family"), "vector-families")

    parts = families.groupBy("family").agg(F.ceil(F.count("*") / FAMILY_ROWS).alias("parts"))
    dealt = families.join(parts, "family").withColumn("part", F.expr("pmod(xxhash64(vec_id), parts)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    dealt = dealt.select("vec_id", "family", "part", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"))
    members = distinct.join(dealt, "vec_id").repartition("family", "left", "right").sortWithinPartitions("family", "left", "right")
    counted = stored(members.mapInArrow(_counted(cosine), "vec_id long, n_links long, root long"), "vector-links")
    reached = components(counted.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("node", "component_id")
    totals = counted.groupBy(F.col("vec_id").alias("node")).agg(F.sum("n_links").alias("n_links"))

    found = groups.join(totals, "node", "left").join(reached, "node", "left")
    found = found.select("digest", "check", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "node").alias("component_id"))
    every = rows.select("vec_id", F.xxhash64("embedding").alias("digest"), F.xxhash64("embedding", F.lit(1)).alias("check")).join(found, ["digest", "check"], "left")
    has_id = F.col("vec_id").isNotNull()
    every = every.select("vec_id", F.when(has_id, F.col("n_links")).alias("n_links"), F.when(has_id, F.coalesce("component_id", "vec_id")).alias("component_id"))
    return every.fillna(0, "n_links").withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document is the set of its word shingles.  Its signature has a short key of
min-hashes for each of several trees.  A tree is the sorted order of its keys:
documents that agree on a long prefix stand side by side, and the prefix that
neighbours share is as deep as the region is dense.  Neighbours whose sketches
look alike are candidates; families of candidates are then linked on their
full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.graph import components
from transitlake.llm.storage import stored
from transitlake.llm.words import mix, shingle_sets

TREES, DEPTH, SKETCH = 16, 8, 32
#: Neighbours share this many min-hashes at least, and their sketches this part.
LEAST_DEPTH, LEAST_ALIKE = 2, 0.5
#: How far along the sorted order a document looks for neighbours.
REACH = 3
#: Shingles that one task compares at a time; larger families are dealt over several tasks.
FAMILY_SHINGLES = 4_000_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(0, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, TREES * DEPTH, dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Min-hashes (16 bits each) of non-empty shingle sets, one row per set."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((TREES * DEPTH, len(sets)), np.uint16)
    for i in range(len(out)):
        least = np.minimum.reduceat(values * _FACTORS[i] + _SHIFTS[i], starts)
        out[i] = mix(least.astype(np.uint64)).astype(np.uint16)
    return out.T


def _described(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches):
        for batch in batches:
            rows = {"n_shingles": [], "digest": [], "trees": [], "sketch": []}
            run: list[np.ndarray] = []

            def flush():
                if run:
                    for s in signatures([x if len(x) else np.zeros(1, np.uint64) for x in run]):
                        rows["trees"].append(s.astype(">u2").tobytes())
                        rows["sketch"].append(s[:: len(s) // SKETCH].astype(np.uint8).tobytes())
                    run.clear()

            for shingles in shingle_sets(batch.column("text"), length):
                rows["n_shingles"].append(len(shingles))
                rows["digest"].append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                run.append(shingles)
                if sum(map(len, run[-1:])) > 200_000 or len(run) == 200:
                    flush()
            flush()
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(rows["n_shingles"], pa.int64()), **{k: pa.array(rows[k], pa.binary()) for k in ("digest", "trees", "sketch")}})

    return describe


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of rows sorted by key."""
    width = 1 + DEPTH
    keys, sketches, ids = np.zeros((0, width), np.uint16), np.zeros((0, SKETCH), np.uint8), np.zeros(0, np.int64)
    for batch in batches:
        if not len(batch):
            continue
        new = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint16).reshape(-1, width)
        keys = np.concatenate([keys, new])
        sketches = np.concatenate([sketches, np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)])
        ids = np.concatenate([ids, batch.column("doc_id").to_numpy()])
        old = len(ids) - len(new)
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            later = np.arange(max(old, step), len(ids))
            later = later[(keys[later, : 1 + LEAST_DEPTH] == keys[later - step, : 1 + LEAST_DEPTH]).all(1)]
            later = later[(sketches[later] == sketches[later - step]).mean(1) >= LEAST_ALIKE]
            if len(later):
                yield pa.RecordBatch.from_pydict({"a": ids[later - step], "b": ids[later]})
        keys, sketches, ids = keys[-REACH:], sketches[-REACH:], ids[-REACH:]


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its component; sets are linked at ``percent`` likeness.

    A search from each set in turn looks only at the sets not reached so far.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    root, marked = np.full(len(sets), -1), np.zeros(int(codes.max()) + 1, bool)
    left = np.arange(len(sets))
    packed, starts = codes, np.cumsum([0, *sizes[:-1]])
    queue: list[int] = []
    while len(left):
        if not queue:
            queue, root[left[0]] = [int(left[0])], left[0]
        here = queue.pop()
        open_ = root[left] < 0
        if open_.sum() * 2 <= len(left) or not open_.any():
            left = left[open_]
            if not len(left):
                break
            packed, starts = np.concatenate([parts[i] for i in left]), np.cumsum([0, *sizes[left][:-1]])
        marked[parts[here]] = True
        shared = np.add.reduceat(marked[packed], starts, dtype=np.int64)
        marked[parts[here]] = False
        found = left[(100 * shared >= percent * (sizes[left] + sizes[here] - shared)) & (root[left] < 0)]
        root[found] = root[here]
        queue += found.tolist()
        if not queue:
            left = left[root[left] < 0]
            if len(left):
                packed, starts = np.concatenate([parts[i] for i in left]), np.cumsum([0, *sizes[left][:-1]])
    return root


def _family_links(length: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def link(ids, sets):
        ids = np.array(ids)
        return pa.RecordBatch.from_pydict({"a": ids[linked_sets(sets, percent)], "b": ids})

    def links(batches):
        family, ids, sets = None, [], []
        for batch in batches:
            keys = zip(batch.column("family").to_pylist(), batch.column("part").to_pylist())
            for key, doc_id, shingles in zip(keys, batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), length)):
                if key != family and ids:
                    yield link(ids, sets)
                    ids, sets = [], []
                family = key
                if len(shingles):
                    ids.append(doc_id)
                    sets.append(shingles)
        if ids:
            yield link(ids, sets)

    return links


def _confirmed(length: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches):
        for batch in batches:
            pairs = zip(shingle_sets(batch.column("text_a"), length), shingle_sets(batch.column("text_b"), length))
            shared = [(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)) for x, y in pairs]
            yield batch.select(["a", "b"]).filter(pa.array([100 * s >= percent * (n - s) and s > 0 for s, n in shared], pa.bool_()))

    return confirm


def _meetings(families: DataFrame, roots: DataFrame) -> DataFrame:
    """(doc_id, family, part) such that all members of a split family not linked so far meet in some part.

    The members outside a family's largest component are dealt over ``rest``
    hands and those inside over ``most``.  Any two hands meet in a part of
    their own, unless both are of the largest component.
    """
    known = families.where("parts > 1").join(roots.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
    known = stored(known.select("doc_id", "family", "n_shingles", F.coalesce("component", "doc_id").alias("component")), "known")
    groups = known.groupBy("family", "component").agg(F.sum("n_shingles").alias("n")).groupBy("family").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
    hands = lambda n: F.ceil(2 * n / FAMILY_SHINGLES)
    groups = groups.select("family", "largest.component", hands(F.col("n") - F.col("largest.n")).alias("rest"), hands(F.col("largest.n")).alias("most")).where("rest > 0")
    dealt = known.join(groups.withColumnRenamed("component", "largest"), "family")
    dealt = dealt.withColumn("hand", F.expr("if(component = largest, rest + pmod(xxhash64(doc_id, 1), most), pmod(xxhash64(doc_id, 1), rest))"))
    dealt = dealt.withColumn("other", F.explode(F.expr("filter(sequence(0, if(hand < rest, rest + most, rest) - 1), x -> x <> hand)")))
    return dealt.select("doc_id", "family", F.expr("least(hand, other) * (rest + most) + greatest(hand, other)").alias("part"))


def near_duplicates(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``documents`` (doc_id, text).

    Documents are linked if their shared shingles are ``percent`` of all their
    shingles or more.  ``component_id`` is the smallest doc_id that links reach
    and ``kept`` marks that document.  A text without words is linked with
    nothing.  Rows with one doc_id count as one document; a row without a
    doc_id is kept and has no component.  Other columns are ignored.

    Texts with the same shingle set are folded before the search.  A family of
    candidates is compared in one task, unless it has more than
    ``FAMILY_SHINGLES`` shingles: it is then dealt over several, neighbours in
    different parts are confirmed pair by pair, and members that are still not
    linked are compared with the whole family, so that no link depends on how
    it was dealt.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(texts.mapInArrow(_described(length), "doc_id long, n_shingles long, digest binary, trees binary, sketch binary"), "signatures")
    filled = described.where("n_shingles > 0 and doc_id is not null")
    distinct = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("trees").alias("trees"), F.first("sketch").alias("sketch")), "distinct")

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    keys = distinct.select("doc_id", "sketch", "trees", tree)
    number = F.unhex(F.lpad(F.hex("tree"), 4, "0"))
    keys = keys.select(F.concat(number, F.expr(f"substring(trees, tree * {2 * DEPTH} + 1, {2 * DEPTH})")).alias("key"), "doc_id", "sketch")
    near = keys.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id").mapInArrow(_neighbours, "a long, b long")
    near = stored(near.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "neighbours")

    families = components(near).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    sizes = distinct.join(families, "doc_id").groupBy("family").agg(F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES).alias("parts"))
    families = stored(families.join(distinct.select("doc_id", "n_shingles"), "doc_id").join(sizes, "family").withColumn("part", F.expr("pmod(xxhash64(doc_id), parts)")), "families")

    def linked(parts: DataFrame) -> DataFrame:
        members = texts.join(parts.select("doc_id", "family", "part"), "doc_id")
        members = members.repartition("family", "part").sortWithinPartitions("family", "part", "doc_id")
        return stored(members.mapInArrow(_family_links(length, percent), "a long, b long"), "links")

    links = linked(families)
    if not families.where("parts > 1").isEmpty():
        part = families.where("parts > 1").select("doc_id", "part")
        apart = near.join(part.toDF("a", "part_a"), "a").join(part.toDF("b", "part_b"), "b").where("part_a <> part_b").select("a", "b")
        pairs = apart.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        links = stored(links.unionByName(pairs.mapInArrow(_confirmed(length, percent), "a long, b long")), "links")
        roots = stored(components(links), "roots")
        meetings = stored(_meetings(families, roots), "meetings")
        if not meetings.isEmpty():
            roots = components(links.unionByName(linked(meetings)))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("component"))
        roots = links.join(smallest, "a").groupBy(F.col("b").alias("id")).agg(F.min("component").alias("component"))
    found = distinct.select("digest", F.col("doc_id").alias("id")).join(roots, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    whole = described.select("doc_id", "n_shingles", "digest").join(found, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component")))
    return whole.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for each node of ``edges`` (a, b); component is the smallest id in it.

    Every round merges each node into the neighbour that comes first in a
    random order, which shrinks the graph by a constant factor whatever its
    shape, until no edge is left.  Rounds are written to shared storage.
    """
    order = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("id"))
    left = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    merges = []
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("a").alias("b"), F.col("b").alias("a")))
        parents = both.groupBy("a").agg(F.min(order("b")).alias("best"))
        parents = stored(parents.select(F.col("a").alias("id"), F.least("best", order("a"))["id"].alias("parent")), "parents")
        merges.append(parents)
        for end in ("a", "b"):
            left = left.join(parents.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("parent", end)
        left = stored(left.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    if not merges:
        return left.select(F.col("a").alias("id"), F.col("b").alias("component"))
    roots = merges[0]
    for parents in merges[1:]:
        later = parents.select(F.col("id").alias("parent"), F.col("parent").alias("later"))
        roots = roots.join(later, "parent", "left").select("id", F.coalesce("later", "parent").alias("parent"))
    smallest = roots.groupBy("parent").agg(F.min("id").alias("component"))
    return roots.join(smallest, "parent").select("id", "component")

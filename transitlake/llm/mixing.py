"""Mixing sources to target weights by cube-method balanced sampling.

A source's target in words over its size is the mean number of times that its
documents are taken.  Whole times are taken outright; the rest is a probability,
the same for each document.  The cube method moves these probabilities, three
documents at a time, along the direction that changes neither the expected
words nor the expected number of documents, until one of the three is certain.
What is left of each block of documents meets in a next round, and the last two
documents of a source are settled by a small landing step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import stored

WEIGHTS, SHARE, MOST_TIMES = (5, 2, 1), 1.5, 2
BLOCK = 50_000
LAST = 12
_EVEN = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, size).

    Sources in order, null last, weigh WEIGHTS in turn and share SHARE times
    all words.  No target exceeds MOST_TIMES its source's size; what is over
    goes to the other sources by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank % len(WEIGHTS)) + 1)
    most = MOST_TIMES * F.col("source_size")
    totals = totals.withColumn("weight", weights).withColumn("level", most / F.col("weight"))
    # Sources reach their limit in the order of limit over weight; the first that doesn't sets the level for the rest.
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    share = (SHARE * F.sum("source_size").over(every) - F.coalesce(full, F.lit(0))) / open_weight
    totals = totals.withColumn("share", share)
    shared = F.min(F.when(F.col("share") <= F.col("level"), F.struct("level", "share"))).over(every)["share"]
    return totals.withColumn("target", F.least(most.cast("double"), shared * F.col("weight"))).select("source", "source_size", "documents", "target")


def flight(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> None:
    """Make all but two or fewer of ``chance`` 0 or 1, keeping its sum and its sum weighted by ``size``."""
    draws = iter(random.random(2 * len(chance) + 2).tolist())
    p, s, held = chance.tolist(), size.tolist(), []
    for new in range(len(p)):
        if not _EVEN < p[new] < 1 - _EVEN:
            p[new] = float(round(p[new]))
            continue
        held.append(new)
        while len(held) == 3:
            a, b, c = held
            way = (s[c] - s[b], s[a] - s[c], s[b] - s[a]) if s[a] != s[b] or s[b] != s[c] else (1, -1, 0)
            up = min((1 - p[i]) / w if w > 0 else -p[i] / w for i, w in zip(held, way) if w)
            down = min(p[i] / w if w > 0 else (p[i] - 1) / w for i, w in zip(held, way) if w)
            step = up if next(draws) * (up + down) < down else -down
            for i, w in zip(held, way):
                p[i] += step * w
                if not _EVEN < p[i] < 1 - _EVEN:
                    p[i] = float(round(p[i]))
            held = [i for i in held if 0 < p[i] < 1]
    chance[:] = p


def landing(chance: np.ndarray, size: np.ndarray, random: np.random.Generator, wanted: float) -> None:
    """Settle what the flight left, then add, drop and exchange documents while that brings the words nearer to ``wanted``.

    For the LAST smallest documents with words every choice is tried.
    """
    rest = np.flatnonzero((chance > 0) & (chance < 1))
    chance[rest] = random.random(len(rest)) < chance[rest]
    off = wanted - float(chance @ size)
    by_size = np.argsort(-size, kind="stable")
    for i in by_size:
        change = float(size[i]) * (1 - 2 * chance[i])
        if change and abs(off - change) < abs(off):
            chance[i] = 1 - chance[i]
            off -= change
    for _ in range(LAST):
        # Of all pairs, exchange the two whose sizes differ by what is off.
        taken, out = np.flatnonzero(chance == 1), by_size[::-1][chance[by_size[::-1]] == 0]
        if not len(taken) or not len(out):
            break
        at = np.searchsorted(size[out], size[taken] + off)[:, None] + [-1, 0]
        left = np.abs(off + size[taken][:, None] - size[out[np.clip(at, 0, len(out) - 1)]])
        pair = np.unravel_index(left.argmin(), left.shape)
        if left[pair] >= abs(off):
            break
        new = out[np.clip(at[pair], 0, len(out) - 1)]
        off += float(size[taken[pair[0]]] - size[new])
        chance[taken[pair[0]]], chance[new] = 0, 1
    last = by_size[size[by_size] > 0][-LAST:]
    choices = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
    chance[last] = choices[np.argmin(np.abs(off + chance[last] @ size[last] - choices @ size[last]))]


def _settled(seed: int):
    def settle(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "key", "copy"], ascending=[False, True, True])
        random = np.random.default_rng([seed, int(block["key"].min()) & (2**63 - 1)])
        chance, size = block["chance"].to_numpy(float).copy(), block["size"].to_numpy()
        wanted = float(chance @ size)
        flight(chance, size, random)
        if block["blocks"].iloc[0] == 1:
            landing(chance, size, random, wanted)
        return block.assign(chance=chance)[["key", "copy", "source", "size", "chance"]]

    return settle


def _key() -> Column:
    """A hash of a row; nulls count, so that a value doesn't pass for that of another column."""
    columns = ["doc_id", "source", "text"]
    return F.xxhash64(*[F.isnull(c) for c in columns], *columns).alias("key")


def mixture(documents: DataFrame, seed: int = 1) -> DataFrame:
    """(key, copy, doc_id, source, size, source_size, target, times) for each row of ``documents`` (doc_id, source, text).

    ``size`` counts the words of the text (null: 0) and ``times`` says how
    often the mix takes the document.  The same rows and seed give the same
    mix; ``key`` is a hash of the row, and equal rows are told apart by number.
    """
    size = F.coalesce(F.regexp_count("text", F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")
    rows = documents.select(_key(), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"))
    rows = stored(rows.groupBy("key", "doc_id", "source", "size").agg(F.count("*").alias("copies")).select("key", "doc_id", "source", "size", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")), "sizes")
    targets = stored(source_targets(rows), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = rows["source"].eqNullSafe(targets["source"])
    rated = rows.join(F.broadcast(targets) if targets.count() < 100_000 else targets, same).drop(targets["source"]).withColumn("rate", rate)

    left, settled = rated.select("key", "copy", "source", "size", (F.col("rate") - F.floor("rate")).alias("chance")), None
    while True:
        blocks = left.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
        dealt = left.join(blocks, left["source"].eqNullSafe(blocks["source"])).drop(blocks["source"])
        dealt = dealt.withColumn("block", F.expr("pmod(xxhash64(key, copy), blocks)"))
        done = stored(dealt.groupBy("source", "block").applyInPandas(_settled(seed), "key long, copy int, source string, size long, chance double"), "settled")
        whole = done.where("chance in (0, 1)").select("key", "copy", "chance")
        settled = whole if settled is None else settled.unionByName(whole)
        left = done.where("chance > 0 and chance < 1")
        if left.isEmpty():
            break
    times = F.floor("rate") + F.col("chance").cast("long")
    return rated.join(settled, ["key", "copy"]).select("key", "copy", "doc_id", "source", "size", "source_size", "target", times.cast("long").alias("times"))


def mixed(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``documents`` with each row as often as the mix takes it, which may be never; other columns may have any name."""
    times = mixture(documents, seed).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("copy", "times"))).alias("taken"))
    rows = documents.select(_key(), F.struct("*").alias("row")).join(times, "key")
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    times = F.get("taken", F.col("copy") - 1)["times"].cast("int")
    return rows.withColumn("times", times).where("times > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("time")).select("row.*")

"""Benchmark items inside documents, by comparing windows of an item's size.

A window starts where the document shares a word shingle with an item, so that
the two would line up.  It is compared with the items of its size of which it
holds a rare shingle: every similar window holds one, and phrases that many
items share bring no pairs.  The comparison is exact, on shingles weighted by
how often each occurs.  Spark expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import stored


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), "")


def _shingles(words: str, length: int) -> Column:
    """Hashes of ``length`` words in a row; none if there are fewer words."""
    run = ", ".join(f"{words}[i + {j}]" for j in range(length))
    return F.expr(f"if(size({words}) < {length}, cast(array() as array<bigint>), transform(sequence(0, greatest(size({words}), {length}) - {length}), i -> xxhash64({run})))")


def _counted(hashes: str) -> Column:
    """Each shingle with its number among equal ones, so that plain sets compare as weighted."""
    return F.expr(f"transform(array(array_sort({hashes})), s -> transform(s, (x, i) -> xxhash64(x, i - array_position(s, x))))[0]")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, length: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, similarity) of the windows of ``documents`` (doc_id, text) like an item.

    ``benchmark`` has (item_id, text).  Similarity is the weighted shared part
    of the shingles of ``length`` words of the item and the window.  Items of
    fewer words have no shingle and match nothing, and neither do null texts or
    rows without a doc_id.  A row appears once for each document, item and place.
    """
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).withColumn("hashes", _shingles("words", length)).where(F.size("hashes") > 0)
    items = stored(items.select("item_id", F.size("words").alias("n"), "hashes"), "items")
    # A similar window lacks fewer shingles of the item than this, so it has one of any so many.
    enough = f"cast(floor(size(hashes) * {1 - similarity:.6f} + 1e-6) as int) + 1"
    first = items.select("n", F.posexplode(F.expr(f"slice(hashes, 1, {enough})")).alias("offset", "hash")).distinct()
    single = items.select("item_id", "n", "hashes", F.explode("hashes").alias("hash"))
    common = single.groupBy("hash").agg(F.count(F.lit(1)).alias("times"))
    rare = single.join(common, "hash").groupBy("item_id", "n", "hashes").agg(F.sort_array(F.collect_list(F.struct("times", "hash"))).alias("ranked"))
    rare = rare.select("item_id", "n", F.explode(F.expr(f"slice(ranked, 1, {enough}).hash")).alias("hash")).distinct()
    nothing = lambda kind: F.lit(None).cast(kind)
    anchors = first.select("hash", "n", "offset", nothing(items.schema["item_id"].dataType).alias("item_id"))
    anchors = stored(anchors.unionByName(rare.select("hash", "n", nothing("int").alias("offset"), "item_id")), "anchors")

    words = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
    places = words.select("doc_id", F.posexplode(_shingles("words", length)).alias("at", "hash")).join(anchors, "hash")
    start = F.when(F.col("offset").isNotNull(), F.struct("n", F.greatest(F.col("at") - F.col("offset"), F.lit(0)).alias("start")))
    hit = F.when(F.col("item_id").isNotNull(), F.struct("n", "at", "item_id"))
    found = stored(places.groupBy("doc_id").agg(F.collect_set(start).alias("starts"), F.collect_set(hit).alias("hits")), "starts")

    windows = words.join(found, "doc_id").select("doc_id", "words", "hits", F.explode("starts").alias("w"))
    inside = F.expr(f"array_distinct(filter(hits, h -> h.n = w.n and h.at between w.start and w.start + w.n - {length}).item_id)")
    windows = windows.select("doc_id", "w.start", F.expr("slice(words, w.start + 1, w.n)").alias("words"), inside.alias("item_ids")).where(F.size("item_ids") > 0)
    near = windows.select("doc_id", "start", _shingles("words", length).alias("own"), "item_ids").withColumn("item_id", F.explode("item_ids"))

    shared = F.size(F.array_intersect(_counted("own"), _counted("hashes")))
    alike = shared / (F.size("own") + F.size("hashes") - shared)
    compared = near.join(items.select("item_id", "hashes"), "item_id").select("doc_id", "item_id", F.col("start").cast("long").alias("first_word"), alike.alias("similarity"))
    compared = compared.groupBy("doc_id", "item_id", "first_word").agg(F.max("similarity").alias("similarity"))
    return compared.where(F.col("similarity") >= similarity)


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item; rows without a doc_id stay."""
    return documents.join(benchmark_matches(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)

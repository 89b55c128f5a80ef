"""Ranked search for the documents that share the most telling words with a text.

Documents are indexed in blocks.  A block's grid of words and documents holds
each word's impact as a treap, so a search looks only at document ranges that
can still reach the best ones found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import stored
from transitlake.llm.treap import Treap, best_columns
from transitlake.llm.words import PUNCTUATION, hashed_words, slices

#: A block ends after so many documents or words, whichever comes first.
BLOCK_DOCUMENTS, BLOCK_WORDS = 8_192, 4_000_000
#: Searches that one task answers for a block at a time.
PACK = 500

BLOCK = "doc_ids binary, terms binary, counts binary, depth int, masks binary, steps binary, leaves binary"


def _lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of texts with words, and of their words."""
    texts = words = 0
    for batch in batches:
        for data, offsets in slices(batch.column("text")):
            _, _, _, first = hashed_words(data, offsets, PUNCTUATION)
            texts += int((np.diff(first) > 0).sum())
            words += int(first[-1])
    yield pa.RecordBatch.from_pydict({"texts": [texts], "words": [words]})


def _impact(times: np.ndarray, length: np.ndarray, texts: int, words: int) -> np.ndarray:
    """What a word adds to a text's score: more the more often it occurs there, less in long texts."""
    return 1_000_000_000 * times // (1_000 * times + 12 * (75 + 25 * length * texts // words))


def _indexed(texts: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def block(ids, hashes, lengths):
        ids, lengths = np.concatenate(ids), np.concatenate(lengths)
        terms, term = np.unique(np.concatenate(hashes), return_inverse=True)
        pairs, times = np.unique(term * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
        term, document = np.divmod(pairs, len(ids))
        counts = np.bincount(term, minlength=len(terms))
        # Frequent words come first, where they fill whole cells.
        order = np.argsort(-counts, kind="stable")
        row = np.empty(len(terms), np.int64)
        row[order] = np.arange(len(terms))
        treap = Treap.build(row[term], document, _impact(times, lengths[document], texts, words))
        packed = (ids, terms[order], counts[order].astype(np.int32), treap.masks, treap.steps, treap.leaves)
        ids, terms, counts, masks, steps, leaves = (pa.array([x.tobytes()], pa.binary()) for x in packed)
        return pa.RecordBatch.from_arrays([ids, terms, counts, pa.array([treap.depth], pa.int32()), masks, steps, leaves], names=[c.split()[0] for c in BLOCK.split(", ")])

    def index(batches):
        ids, hashes, lengths = [], [], []
        for batch in batches:
            at = 0
            for data, offsets in slices(batch.column("text")):
                found, _, _, first = hashed_words(data, offsets, PUNCTUATION)
                size = np.diff(first)
                ids.append(batch.column("doc_id").to_numpy()[at : at + len(size)][size > 0])
                hashes.append(found)
                lengths.append(size[size > 0])
                at += len(size)
                if sum(map(len, ids)) >= BLOCK_DOCUMENTS or sum(map(len, hashes)) >= BLOCK_WORDS:
                    if sum(map(len, hashes)):
                        yield block(ids, hashes, lengths)
                    ids, hashes, lengths = [], [], []
        if sum(map(len, hashes)):
            yield block(ids, hashes, lengths)

    return index


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items, terms, times, at = [], [], [], 0
        for data, offsets in slices(batch.column("text")):
            found, _, _, first = hashed_words(data, offsets, PUNCTUATION)
            for a, b in zip(first[:-1], first[1:]):
                term, count = np.unique(found[a:b], return_counts=True)
                items.append(np.full(len(term), batch.column("item").to_numpy()[at]))
                terms.append(term.view(np.int64))
                times.append(count)
                at += 1
        if items:
            yield pa.RecordBatch.from_pydict({"item": np.concatenate(items), "term": np.concatenate(terms), "times": np.concatenate(times)})


def _places(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted terms a block has, and where."""
    order = np.argsort(terms)
    at = order[np.minimum(np.searchsorted(terms, wanted, sorter=order), len(terms) - 1)]
    has = terms[at] == wanted
    return has, at[has]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, documents) of a block for the terms of a pack of searches."""
    for batch in batches:
        for terms, counts, wanted in zip(*(batch.column(c) for c in ("terms", "counts", "wanted"))):
            wanted = wanted.values.to_numpy()
            has, at = _places(np.frombuffer(terms.as_buffer(), np.int64), wanted)
            yield pa.RecordBatch.from_pydict({"term": wanted[has], "documents": np.frombuffer(counts.as_buffer(), np.int32)[at].astype(np.int64)})


def _searched(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(item, doc_id, score) of each search's best documents among a task's blocks."""

    def search(batches):
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for row in range(len(batch)):
                part = lambda name, kind: np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                treap = Treap(batch.column("depth")[row].as_py(), part("masks", np.uint8), part("steps", np.uint8), part("leaves", np.uint32))
                doc_ids, terms = part("doc_ids", np.int64), part("terms", np.int64)
                for item in batch.column("searches")[row]:
                    key = item["item"].as_py()
                    has, at = _places(terms, item["terms"].values.to_numpy())
                    if has.any():
                        ids, scores = best.get(key, none)
                        least = max(1, int(scores[-1])) if len(scores) == count else 1
                        # Equal scores go to the smaller doc_id, so a tie at the end takes all that have it.
                        found, sums = best_columns(treap, at, item["weights"].values.to_numpy()[has], count, least)
                        ids, scores = np.concatenate([ids, doc_ids[found]]), np.concatenate([scores, sums])
                        order = np.lexsort((ids, -scores))[:count]
                        best[key] = ids[order], scores[order]
        if best:
            ids, scores = (np.concatenate(x) for x in zip(*best.values()))
            yield pa.RecordBatch.from_pydict({"item": np.repeat([*best], [len(x) for x, _ in best.values()]), "doc_id": ids, "score": scores})

    return search


def best_documents(documents: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score) of the documents that fit each item best.

    ``documents`` has (doc_id, text) and ``items`` (item_id, text).  Words are
    runs of letters, digits and characters beyond ASCII; A-Z count as a-z.  A
    word weighs more the fewer documents have it.  An item gets its ``count``
    documents of highest score above 0, equal ones by ascending doc_id.  Texts
    that are null or without words match nothing; rows without a doc_id are
    left out; repeated rows of items count once.
    """
    texts = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = texts.select("text").mapInArrow(_lengths, "texts long, words long").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words")).first()
    given = items.select("item_id", F.col("text").cast("string").alias("text"), F.xxhash64("item_id", "text").alias("item")).dropDuplicates(["item"])
    if not size["words"]:
        return given.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    # Blocks take documents in order of doc_id, so that of equal scores in a block the first column has the smallest.
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = stored(ordered.mapInArrow(_indexed(size["texts"], size["words"]), BLOCK), "word-index")

    terms = stored(given.select("item", "text").mapInArrow(_item_terms, "item long, term long, times long"), "item-terms")
    packs = -(-max(1, given.count()) // PACK)
    pack = lambda c: F.pmod(F.xxhash64(c), F.lit(packs)).alias("pack")
    every_pack = F.explode(F.expr(f"sequence(0L, {packs - 1}L)")).alias("pack")
    wanted = terms.select(pack("term"), "term").groupBy("pack").agg(F.collect_set("term").alias("wanted"))
    known = index.select("terms", "counts", every_pack).join(wanted, "pack").select("terms", "counts", "wanted")
    known = known.mapInArrow(_frequencies, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents"))
    weight = F.floor(1000 * F.log((2 * F.lit(size["texts"]) + 2) / (2 * F.col("documents") + 1)))
    weighed = terms.join(known, "term").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("term", (weight * F.col("times")).alias("weight")))).alias("terms"))
    searches = weighed.select(pack("item"), F.struct("item", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")).alias("search"))
    searches = stored(searches.groupBy("pack").agg(F.collect_list("search").alias("searches")), "searches")

    found = index.withColumn("pack", every_pack).join(searches, "pack").drop("pack", "counts").mapInArrow(_searched(count), "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).join(given.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")

"""Ranked search against a plain scan of all documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from transitlake.llm import search
from transitlake.llm.treap import Treap, best_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, count=20):
    bags = {d: Counter(words(t)) for d, t in documents}
    bags = {d: b for d, b in bags.items() if b}
    total, frequency = sum(b.total() for b in bags.values()), Counter(w for b in bags.values() for w in b)
    weight = {w: math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * n + 1))) for w, n in frequency.items()}
    out = {}
    for item, text in items:
        scores = []
        for doc, bag in bags.items():
            m = 75 + 25 * bag.total() * len(bags) // total
            score = sum(weight[w] * (10**9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in words(text) if bag[w])
            scores += [(-score, doc)] if score > 0 else []
        out |= {(item, i + 1): (doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:count])}
    return out


def found(spark, documents, items):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in search.best_documents(documents, items).collect()}


def test_treap_finds_the_best_columns():
    random = np.random.default_rng(5)
    for rows, columns, n in ((1, 1, 1), (3, 900, 1_500), (700, 40, 5_000), (300, 300, 20_000)):
        grid = np.zeros((rows, columns), np.int64)
        grid[random.integers(0, rows, n), random.integers(0, columns, n)] = random.integers(1, 900, n)
        treap = Treap.build(*np.nonzero(grid), grid[np.nonzero(grid)])
        for count in (1, 20):
            chosen = random.permutation(rows)[:7]
            weights = random.integers(0, 5, len(chosen))
            sums = weights @ grid[chosen]
            want = [c for c in np.lexsort((np.arange(columns), -sums)) if sums[c] > 0][:count]
            got, scores = best_columns(treap, chosen, weights, count, width=4)
            assert got.tolist() == want and scores.tolist() == sums[want].tolist()


@pytest.mark.parametrize("block", [8_192, 30])
def test_search_equals_a_scan_of_all_documents(spark, odd, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(search, "PACK", 15)
    documents, items = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_search([(r.doc_id, r.text) for r in documents.collect()], {(r.item_id, r.text) for r in items.collect()})
    assert found(spark, documents, items) == want


def test_search_of_odd_rows(spark):
    documents = [(i, t, "x") for i, t in enumerate([None, "", "...", "Ärger über ärger", "a b c", "A-B_C", "a b c", "one two " * 500, "two", "\0two\0"])] + [(None, "two", "x")]
    items = [("p", "two"), ("p", "two"), ("q", "a, B; c"), ("r", None), ("s", "none of these"), ("t", "ärger"), (None, "one")]
    given = spark.createDataFrame(documents, "doc_id long, text string, score string"), spark.createDataFrame(items, "item_id string, text string")
    assert found(spark, *given) == plain_search([d[:2] for d in documents if d[0] is not None], set(items))
    assert search.best_documents(given[0].limit(0), given[1]).collect() == [] == search.best_documents(given[0], given[1].limit(0)).collect()

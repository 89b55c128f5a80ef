"""Personal data in documents, and the words around it that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Masking
them is not enough where another word reveals the masked value: a project name
that only ever stands next to one person's address, say.  How much a word tells
about a value is their pointwise mutual information over the corpus, as a part
of the value's own information content: 0 if they meet by chance, 1 if the word
never stands anywhere else.  Words above a threshold are generalised to their
kind, words above a higher one are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import stored
from transitlake.llm.words import PUNCTUATION, hashed_words, slices

KINDS = ("email", "ip", "card", "phone")
#: Words on either side of a value that count as standing with it.
CONTEXT_WORDS = 8
#: Different surroundings that a word must share with a value before it can count as telling.
LEAST_MEETINGS = 3
GENERALISE_FROM, REMOVE_FROM = 0.8, 0.95

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each @ in turn, which spares a search from every letter."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d * 2 - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def personal_values(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each value, by kind and then place, in code points."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


_FOUND = "key long, doc_id long, spans array<struct<kind: string, start: int, end: int>>, near array<struct<value: string, context: long, word: long, start: int, end: int>>"


def _surroundings(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """The words near each value, outside of all values."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words, starts, ends, _ = hashed_words(data, np.array([0, len(data)]), PUNCTUATION)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts, ends = chars[starts], chars[ends]
    free = np.ones(len(words), bool)
    for _, a, b in spans:
        free[np.searchsorted(ends, a, "right") : np.searchsorted(starts, b)] = False
    words, starts, ends = words[free].view(np.int64), starts[free], ends[free]
    out = []
    for kind, a, b in spans:
        value = text[a:b].lower() if kind in ("email", "ip") else _digits(text[a:b])
        at = int(np.searchsorted(starts, a))
        near = slice(max(0, at - CONTEXT_WORDS), at + CONTEXT_WORDS)
        context = int(np.bitwise_xor.reduce(words[near])) if len(words[near]) else 0
        out += [{"value": f"{kind}:{value}", "context": context, "word": w, "start": s, "end": e} for w, s, e in zip(words[near].tolist(), starts[near].tolist(), ends[near].tolist())]
    return out


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    word = pa.list_(pa.struct([("value", pa.string()), ("context", pa.int64()), ("word", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans, near = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = personal_values(text)
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            near.append(_surroundings(text, found) if found else [])
        yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "doc_id": batch.column("doc_id"), "spans": pa.array(spans, span), "near": pa.array(near, word)})


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each slice a word stands."""
    for batch in batches:
        for data, offsets in slices(batch.column("text")):
            words, _, _, first = hashed_words(data, offsets, PUNCTUATION)
            each = [np.unique(words[a:b]) for a, b in zip(first[:-1], first[1:])]
            word, count = np.unique(np.concatenate(each), return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "documents": count.astype(np.int64)})


def telling_words(found: DataFrame, texts: DataFrame) -> DataFrame:
    """(value, word, disclosure) of the words that tell more about a value than GENERALISE_FROM."""
    near = found.select("key", F.explode("near").alias("n")).select("key", "n.value", "n.context", "n.word")
    contexts = near.groupBy("value").agg(F.approx_count_distinct("context", 0.02).alias("about"))
    meetings = near.select("value", "word", "context").distinct().groupBy("value", "word").agg(F.count("*").alias("meetings"))
    met = stored(meetings.where(F.col("meetings") >= LEAST_MEETINGS), "meetings")
    counts = texts.select("text").mapInArrow(_document_counts, "word long, documents long")
    counts = counts.join(met.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.sum("documents").alias("documents"))
    told = met.join(counts, "word").join(contexts, "value").withColumn("whole", F.lit(found.count()))
    about = F.greatest("about", "meetings")
    information = F.log(F.greatest(F.col("whole") / about, F.lit(1.0 + 1e-9)))
    mutual = F.log(F.col("whole") * F.col("meetings") / (about * F.greatest("documents", "meetings")))
    return told.select("value", "word", (mutual / information).alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def personal_spans(documents: DataFrame) -> DataFrame:
    """(key, doc_id, spans, words) for each row of ``documents`` (doc_id, text).

    ``spans`` are the values found by pattern (kind, start, end), ``words`` the
    telling words around them (start, end, removed).  Positions are code
    points, ends exclusive.  A null text counts as empty; repeated rows get
    the same spans each.  ``key`` is a hash of doc_id and text.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = texts.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")
    found = stored(keyed.mapInArrow(_found, _FOUND), "personal")
    told = telling_words(found, texts)
    near = found.select("key", F.explode("near").alias("n")).select("key", "n.value", "n.word", "n.start", "n.end")
    words = near.join(told, ["value", "word"]).groupBy("key", "start", "end").agg(F.max("disclosure").alias("d"))
    word = F.struct("start", "end", (F.col("d") >= REMOVE_FROM).alias("removed"))
    words = words.groupBy("key").agg(F.array_sort(F.collect_list(word)).alias("words"))
    return found.select("key", "doc_id", "spans").join(words, "key", "left").withColumn("words", F.coalesce("words", F.expr("cast(array() as array<struct<start: int, end: int, removed: boolean>>)")))


def _masked(text: str | None, spans: list[dict], words: list[dict]) -> str | None:
    if text is None:
        return None
    marks = [(s["start"], s["end"], f"[{s['kind'].upper()}]") for s in spans]
    for w in words:
        term = text[w["start"] : w["end"]]
        kind = "[NUMBER]" if term.isdigit() else "[NAME]" if term[:1].isupper() else "[WORD]"
        marks.append((w["start"], w["end"], "" if w["removed"] else kind))
    parts, done = [], 0
    for start, end, mark in sorted(marks):
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("text", "spans", "words")))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array([_masked(*r) for r in rows], pa.string())})


def without_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with values masked, telling words generalised or removed; null stays null."""
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))
    spans = personal_spans(documents).select("key", "spans", "words").dropDuplicates(["key"])
    return keyed.join(spans, "key").select("doc_id", "text", "spans", "words").mapInArrow(_rewritten, "doc_id long, text string")

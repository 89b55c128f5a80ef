"""Token ids of a corpus in compressed blocks.

The files hold the documents in ascending doc_id order.  A segment is a run of
whole documents with one frequency table; its blocks are coded independently
(see ``range_coder``) and each has its own checksum, so any of them can be
decoded alone.  The container is Parquet, written and committed by Spark.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.range_coder import decoded, encoded, frequencies

SEGMENT_TOKENS = 1 << 21
END_ID = 1
#: Words whose ids a Python worker keeps.
KEPT_WORDS = 800_000

_BLOCK = "array<struct<tokens: int, checksum: long, states: binary, words: binary>>"
_SEGMENT = f"file int, segment int, doc_id array<long>, n_tokens array<long>, ids binary, frequencies binary, blocks {_BLOCK}"


def _byte_letters() -> dict[int, str]:
    """Byte-level BPE's letter for each byte, by the byte's Latin-1 character."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordEncoder:
    """A lower-casing byte-level BPE tokenizer that drops white space, run once for each different word.

    Words are what spaces and line breaks part.  Letters with plain punctuation
    after them, most words of a text, go straight to the tokenizer's model;
    its normalizer and splitter see all others.
    """

    LETTERS = _byte_letters()
    MARKS = ".,;:!?"

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.model = self.tokenizer.model
        self.kept: dict[str, bytes] = {"": b""}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def _learn(self, words: set[str]) -> None:
        kept, model, letters = self.kept, self.model.tokenize, self.LETTERS
        for word in words:
            stem = word.rstrip(self.MARKS)
            plain = stem.lower() if stem.isascii() else normalize("NFC", stem).lower()
            if not (stem.isalpha() and plain.isalpha()) or "\u03a3" in stem:  # a capital sigma has two lower-case forms
                kept[word] = self._whole(word)
                continue
            own = kept.get(stem)
            if own is None:
                own = kept[stem] = array("I", [t.id for t in model(plain.encode().decode("latin-1").translate(letters))]).tobytes()
            if stem != word:
                marks = word[len(stem) :]
                if marks not in kept:
                    kept[marks] = self._whole(marks)
                kept[word] = own + kept[marks]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.kept) > KEPT_WORDS:
            self.kept = {"": b""}
        new = set().union(*split).difference(self.kept)
        self._learn(new)
        return [b"".join(map(self.kept.__getitem__, words)) for words in split]


@cache
def _encoder(file: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(file)


def _segments(file: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = pa.list_(pa.struct([("tokens", pa.int32()), ("checksum", pa.int64()), ("states", pa.binary()), ("words", pa.binary())]))

    def segment(number: int, doc_ids: list, documents: list[bytes]) -> pa.RecordBatch:
        tokens = np.frombuffer(b"".join(documents), np.uint32)
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        table, scale = frequencies(counts[ids])
        rank = np.zeros(len(counts), np.int32)
        rank[ids] = np.arange(len(ids))
        blocks, at = [], 0
        for n, states, words in encoded(rank[tokens], table, scale):
            blocks.append({"tokens": n, "checksum": zlib.crc32(tokens[at : at + n]), "states": states, "words": words})
            at += n
        part = lambda x: zlib.compress(x.astype(np.uint32).tobytes(), 1)
        row = {"file": TaskContext.get().partitionId(), "segment": number, "doc_id": doc_ids, "n_tokens": [len(d) // 4 for d in documents], "ids": part(np.diff(ids, prepend=0)), "frequencies": part(table), "blocks": blocks}
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), types]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), kinds)], names=list(row))

    def segments(batches):
        encode, end = _encoder(file), np.uint32(END_ID).tobytes()
        number = size = 0
        doc_ids, documents = [], []
        for batch in batches:
            for at in range(0, len(batch), 256):
                piece = batch.slice(at, 256)
                tokens = encode([t or "" for t in piece.column("text").to_pylist()])
                for doc_id, own in zip(piece.column("doc_id").to_pylist(), tokens):
                    doc_ids.append(doc_id)
                    documents.append(own + end)
                    size += len(own) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield segment(number, doc_ids, documents)
                        number, size, doc_ids, documents = number + 1, 0, [], []
        if documents:
            yield segment(number, doc_ids, documents)

    return segments


def encoded_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per segment of ``documents`` (doc_id, text), each text followed by END_ID.

    A null text counts as empty.  Rows without a doc_id come first and repeated
    doc_ids stand in the order of their texts.  ``tokenizer_file`` is a path that
    the executors can read; its tokenizer must drop white space.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.repartitionByRange("doc_id", "text").sortWithinPartitions("doc_id", "text").mapInArrow(_segments(tokenizer_file), _SEGMENT)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = lambda x: np.frombuffer(zlib.decompress(x), np.uint32)
    for batch in batches:
        for row in batch.to_pylist():
            ids, table = np.cumsum(numbers(row["ids"])).astype(np.uint32), numbers(row["frequencies"]).astype(np.uint64)
            blocks = [(b["tokens"], b["states"], b["words"]) for b in row["blocks"]]
            tokens, at = ids[decoded(blocks, table, int(table.sum()).bit_length() - 1)], 0
            for block in row["blocks"]:
                if zlib.crc32(tokens[at : at + block["tokens"]]) != block["checksum"]:
                    raise ValueError(f"damaged block in file {row['file']}, segment {row['segment']}")
                at += block["tokens"]
            ends = np.cumsum(row["n_tokens"])
            starts = ends - row["n_tokens"]
            for i in range(0, len(ends), 1024):
                j = slice(i, i + 1024)
                own = [tokens[a:b].tobytes() for a, b in zip(starts[j], ends[j])]
                yield pa.RecordBatch.from_pydict({"doc_id": pa.array(row["doc_id"][j], pa.int64()), "start": starts[j] + row["before"], "n_tokens": ends[j] - starts[j], "ids": own})


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) from written segments.

    ``start`` counts the ids of all documents before, ``ids`` are little-endian
    32-bit integers.  A block that doesn't match its checksum is an error.
    """
    segments = spark.read.parquet(path)
    sizes = segments.select("file", "segment", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    in_file = F.sum("size").over(Window.partitionBy("file").orderBy("segment")) - F.col("size")
    files = sizes.groupBy("file").agg(F.sum("size").alias("all"))
    files = files.select("file", (F.sum("all").over(Window.orderBy("file")) - F.col("all")).alias("files_before"))
    before = sizes.withColumn("in_file", in_file).join(files, "file").select("file", "segment", (F.col("in_file") + F.col("files_before")).alias("before"))
    return segments.join(F.broadcast(before), ["file", "segment"]).mapInArrow(_decoded, "doc_id long, start long, n_tokens long, ids binary")

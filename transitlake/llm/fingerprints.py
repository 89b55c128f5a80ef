"""Document fingerprints: the word shingles whose hash lies below a fixed fraction.

Every text keeps the same fraction of its shingles, so a fingerprint grows with
its text, a shorter text can be found inside a longer one, and the fingerprint of
several texts together follows from theirs.  A text with no shingle below the
fraction keeps its smallest, which only tells whether two such texts are equal.
That is rare from about 20 words on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.words import shingle_sets

WORDS = 5
#: One in 2**FRACTION_BITS shingles is kept.
FRACTION_BITS = 2
HASH_BYTES = 6


def fingerprint(shingles: np.ndarray) -> str:
    """The fingerprint of a text's distinct shingles, given in ascending order."""
    kept = shingles[: max(1, int(np.searchsorted(shingles, np.uint64(2 ** (64 - FRACTION_BITS)))))]
    return kept.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes().hex(" ", HASH_BYTES)


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text, as ``with_fingerprint`` adds it."""
    return pa.array([fingerprint(s) for s in shingle_sets(texts, WORDS)], pa.string())


def _added(column: str, into: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, fingerprints(batch.column(column))], names=[*batch.schema.names, into])

    return add


def with_fingerprint(df: DataFrame, column: str = "text", into: str = "fingerprint") -> DataFrame:
    """``df`` with the fingerprint of a text column: the kept shingle hashes in ascending order, parted by spaces.

    Null counts as empty; texts without words have an empty fingerprint.  A
    column named ``into`` is replaced.
    """
    df = df.drop(into)
    schema = T.StructType([*df.schema, T.StructField(into, T.StringType())])
    return df.mapInArrow(_added(column, into), schema)


def _below(c: Column) -> Column:
    """The hashes below the fraction."""
    return F.filter(F.split(c, " "), lambda h: (h < f"{2 ** (8 - FRACTION_BITS):02x}") & (h != ""))


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two fingerprinted texts' shingles together."""
    below = F.array_sort(F.array_union(_below(a), _below(b)))
    smallest = F.least(F.when(a != "", a), F.when(b != "", b))
    return F.when(F.size(below) > 0, F.array_join(below, " ")).otherwise(F.coalesce(smallest, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Estimated shared part (0 to 1) of all shingles of two fingerprinted texts."""
    x, y = _below(a), _below(b)
    shared = F.size(F.array_intersect(x, y))
    every = F.size(x) + F.size(y) - shared
    return F.when(a == b, 1.0).when(every == 0, 0.0).otherwise(shared / every)


def containment(a: Column, b: Column) -> Column:
    """Estimated part (0 to 1) of ``a``'s shingles that ``b`` has too, whatever the length of ``b``."""
    x, y = _below(a), _below(b)
    return F.when(a == b, 1.0).when(F.size(x) == 0, 0.0).otherwise(F.size(F.array_intersect(x, y)) / F.size(x))

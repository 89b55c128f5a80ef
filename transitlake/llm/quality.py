"""Document quality by ordinal regression on graded ratings.

One weight for each hashed feature gives a document a score; ordered thresholds
cut the score into grades.  The chance of a grade of at least k is the logistic
function of the score minus threshold k, which gives the expected grade and the
chance of the lowest ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.words import PUNCTUATION, hashed_words, slices

WORD_BITS = 18
FEATURES = (1 << WORD_BITS) + (1 << 16)
#: Rated documents that the fit uses at most, those with the smallest hash of their doc_id.
FIT_ROWS = 12_000
#: Step size, pull of weights towards 0, and the value that byte pairs of a whole text have together.
RATE, SHRINK, PAIR_VALUE = 0.1, 0.1, 32.0


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(places, values) of each text: its different words, and its pairs of neighbouring bytes by share."""
    for data, offsets in slices(texts):
        words, _, _, first = hashed_words(data, offsets, PUNCTUATION)
        places = (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        pairs = data[:-1].astype(np.int64) * 256 + data[1:] + (1 << WORD_BITS)
        for i in range(len(offsets) - 1):
            own = np.unique(places[first[i] : first[i + 1]])
            pair, count = np.unique(pairs[offsets[i] : max(offsets[i], offsets[i + 1] - 1)], return_counts=True)
            yield np.concatenate([own, pair]).astype(np.int32), np.concatenate([np.ones(len(own)), PAIR_VALUE * np.sqrt(count / max(1, count.sum()))]).astype(np.float32)


def fitted(rows: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) by adaptive gradient steps on the likelihood, one document at a time.

    Features of a few documents only keep weight 0.
    """
    top, known = int(grades.max(initial=1)), np.zeros(FEATURES, np.int32)
    for places, _ in rows:
        known[places] += 1
    known = known >= max(5, len(rows) // 400)
    rows = [(p[known[p]], v[known[p]]) for p, v in rows]
    weights, squares = np.zeros(FEATURES), np.full(FEATURES, 1e-2)
    levels = np.arange(1, top + 1)
    part = np.array([np.clip((grades >= k).mean() if len(grades) else 0.5, 0.01, 0.99) for k in levels])
    thresholds, steps = -np.log(part / (1 - part)), np.ones(top)
    random = np.random.default_rng(3)
    for _ in range(8 + 24_000 // max(1, len(rows))):
        for i in random.permutation(len(rows)):
            places, values = rows[i]
            pull = (levels <= grades[i]) - at_least(weights[places] @ values, thresholds)
            gradient = pull.sum() * values
            squares[places] += gradient**2
            rate = RATE / np.sqrt(squares[places])
            moved = weights[places] + rate * gradient
            weights[places] = np.sign(moved) * np.maximum(0, np.abs(moved) - rate * SHRINK)
            steps += pull**2
            thresholds = np.maximum.accumulate(thresholds - RATE * pull / np.sqrt(steps))
    return weights, thresholds


def at_least(score: float, thresholds: np.ndarray) -> np.ndarray:
    """The chance of each grade from 1 up, or a better one."""
    return 1 / (1 + np.exp(np.clip(thresholds - score, -50, 50)))


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, grades = [], []
    for batch in batches:
        rows += features(batch.column("text"))
        grades += batch.column("grade").to_pylist()
    weights, thresholds = fitted(rows, np.array(grades, np.int64))
    yield pa.RecordBatch.from_pydict({"weights": [weights.astype(np.float32).tobytes()], "thresholds": [thresholds.tolist()]})


@dataclass(frozen=True)
class Grader:
    weights: np.ndarray
    thresholds: np.ndarray


def fit_grader(documents: DataFrame, ratings: DataFrame) -> Grader:
    """A grader from ``ratings`` (doc_id, grade from 0) of some ``documents`` (doc_id, text).

    The fit takes FIT_ROWS ratings at most and runs in one task.  Ratings
    without a grade or document are left out; without any, every document
    gets the same grade.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    rated = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(FIT_ROWS)
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(rated), "doc_id")
    row = texts.repartition(1).sortWithinPartitions("doc_id", "grade").select("text", "grade").mapInArrow(_fit, "weights binary, thresholds array<double>").first()
    if row is None:
        return Grader(np.zeros(FEATURES, np.float32), np.zeros(1))
    return Grader(np.frombuffer(row["weights"], np.float32), np.array(row["thresholds"]))


def _graded(grader: Grader) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def grade(batches):
        for batch in batches:
            scores = np.array([grader.weights[p] @ v for p, v in features(batch.column("text"))], float)
            chances = np.array([at_least(s, grader.thresholds) for s in scores]).reshape(len(scores), -1)
            new = {"score": scores, "expected_grade": chances.sum(1), "low_chance": 1 - chances[:, 0], "top_chance": chances[:, -1]}
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new.values())], names=[*batch.schema.names, *new])

    return grade


GRADED = ("score", "expected_grade", "low_chance", "top_chance")


def graded(documents: DataFrame, grader: Grader) -> DataFrame:
    """``documents`` with a text's score, expected grade, and chances of the lowest and the best grade.

    A null text counts as empty.  Columns of these names are replaced.
    """
    documents = documents.drop(*GRADED)
    schema = T.StructType([*documents.schema, *(T.StructField(name, T.DoubleType()) for name in GRADED)])
    return documents.mapInArrow(_graded(grader), schema)


def grades(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from ``labels`` (doc_id, quality, toxic): 0 toxic, 1 poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality") + 1).alias("grade"))

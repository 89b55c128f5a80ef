"""Whitening of vectors by the leading components of their covariance.

Each partition keeps an eigendecomposition up to date while it reads, the
partitions' spectra are merged the same way, and one more pass measures the
covariance within the eigenvectors found and corrects them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.llm.spectra import Spectrum
from transitlake.llm.storage import stored
from transitlake.llm.vectors import matrix

#: Vectors taken into a spectrum at a time.
BLOCK = 4_096
#: Spectra merged by one task.
MERGED = 16

SPECTRUM = "part long, n long, mean array<double>, sums array<double>, eigenvalues array<double>, eigenvectors array<double>"


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors' sums by dimension, and components (one a row) with their variances; ``total`` is the whole variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def scaled(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)[:, None]


def _blocks(batches: Iterator[pa.RecordBatch], vector: str) -> Iterator[np.ndarray]:
    held, n = [], 0
    for batch in batches:
        if len(batch):
            held.append(matrix(batch.column(vector)))
            n += len(batch)
        if n >= BLOCK:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


def _row(part: int, spectrum: Spectrum, sums: np.ndarray) -> dict[str, list]:
    return {"part": [part], "n": [spectrum.n], "mean": [spectrum.mean], "sums": [sums], "eigenvalues": [spectrum.values], "eigenvectors": [spectrum.vectors.ravel()]}


def _spectra(vector: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def spectra(batches):
        from pyspark import TaskContext

        spectrum, sums = None, 0
        for block in _blocks(batches, vector):
            spectrum = spectrum or Spectrum.empty(block.shape[1])
            spectrum.add(block)
            sums = sums + block.sum(0)
        if spectrum:
            yield pa.RecordBatch.from_pydict(_row(TaskContext.get().partitionId(), spectrum, sums))

    return spectra


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    size = len(rows["mean"].iloc[0])
    whole, sums = Spectrum.empty(size), np.zeros(size)
    for r in rows.sort_values("part").itertuples():
        whole.merge(Spectrum(r.n, np.array(r.mean), np.array(r.eigenvalues), np.array(r.eigenvectors).reshape(size, size)))
        sums += r.sums
    return pd.DataFrame(_row(int(rows["part"].min()) // MERGED, whole, sums))


def _scatter(rows: DataFrame, vector: str, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Sum of the squares of the centred vectors' projections on ``basis`` (columns)."""

    def scatter(batches):
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for block in _blocks(batches, vector):
            at = (block - mean) @ basis
            total += at.T @ at
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.select(vector).mapInArrow(scatter, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    out = np.zeros(basis.shape[1] ** 2)
    for r in sums.collect():
        out[r["place"]] = r["value"]
    return out.reshape(basis.shape[1], -1)


def fit_whitening(rows: DataFrame, vector: str, components: int) -> Whitening | None:
    """The leading components of a column of equally long, finite vectors; None without rows.

    Directions in which the vectors don't differ are no components, so there
    may be fewer.  Only spectra and sums by dimension reach the driver.
    """
    spectra = stored(rows.select(vector).mapInArrow(_spectra(vector), SPECTRUM), "spectra")
    while spectra.count() > 1:
        spectra = stored(spectra.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(_merged, SPECTRUM), "spectra")
    one = spectra.first()
    if one is None:
        return None
    size, n, sums = len(one["mean"]), one["n"], np.array(one["sums"])
    basis = np.array(one["eigenvectors"]).reshape(size, size)
    variances, turn = np.linalg.eigh(_scatter(rows, vector, sums / n, basis) / n)
    order = [i for i in np.argsort(-variances)[:components] if variances[i] > 1e-12 * variances.max() and variances[i] > 0]
    return Whitening(n, sums, (basis @ turn).T[order], variances[order], float(variances.sum()))


def with_whitened(rows: DataFrame, vector: str, model: Whitening, into: str = "whitened") -> DataFrame:
    """``rows`` with each vector's place along the components, in standard deviations; a column named ``into`` is replaced."""
    rows = rows.drop(into)

    def add(batches):
        for batch in batches:
            at = (matrix(batch.column(vector)) - model.mean) @ model.scaled().T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(at), pa.list_(pa.float64()))], names=[*batch.schema.names, into])

    return rows.mapInArrow(add, T.StructType([*rows.schema, T.StructField(into, T.ArrayType(T.DoubleType()))]))


def identity_error(rows: DataFrame, vector: str, model: Whitening) -> float:
    """Largest difference of the whitened vectors' covariance from the identity, measured over all rows."""
    if not len(model.components):
        return 0.0
    covariance = _scatter(rows, vector, model.mean, model.scaled().T) / model.n
    return float(np.abs(covariance - np.eye(len(covariance))).max())

"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is not null or empty and holds finite numbers only.

    Vectors of another length than most cannot be compared with the others and
    are left out too; of two lengths equally frequent the greater counts.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, lambda x: F.coalesce(bad(x), F.lit(True))))
    usual = whole.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(vector) == (usual["size"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)

"""Intermediate tables in the cluster's shared folder.

A stage that later stages read more than once is written there, so that a lost
executor costs a reread and not a recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitlake.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

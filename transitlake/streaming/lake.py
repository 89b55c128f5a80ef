"""Where one deployment keeps its tables and checkpoints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from transitlake.session import new_run_dir, run_id


@dataclass(frozen=True)
class Lake:
    """Tables under ``root/tables``, checkpoints under ``root/checkpoints``,
    catalog tables in ``database``.

    Bronze, silver and rejects are stored in ``table_format``: Parquet, or a
    format with versions of its own, such as iceberg, whose connector the session has.
    """

    root: str
    database: str
    table_format: str = "parquet"

    def path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def open_lake(spark: SparkSession, root: str, database: str, table_format: str = "parquet") -> Lake:
    """The lake in a given folder, new or not."""
    lake = Lake(root.rstrip("/"), database, table_format)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{lake.root}/warehouse'")
    return lake


def new_lake(spark: SparkSession, job: str) -> Lake:
    """A fresh lake in a new folder under the shared folder, with its own database."""
    return open_lake(spark, new_run_dir(spark, job), f"{job}_{run_id()}")

"""Lake tables: reading, creating, appending and schema changes.

Tables are Parquet.  Schema changes that Parquet tables cannot make in place
(dropping a column, back-filling a new one) write the changed table to a new
folder and point the catalog table at it; the old folder is left as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlake.session import run_id


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Batch scan of a Parquet table; only ``columns`` are read when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Batch scan of a catalog table, all or some columns."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def read_table_stream(spark: SparkSession, table: str, max_files: int | None = None) -> DataFrame:
    """A catalog table's appends as a stream, oldest files first."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.table(table)


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str | None = None,
                 provider: str = "parquet", partitioned_by: list[str] | None = None) -> None:
    """Create the table's database and the table itself if they are missing.

    Without ``location`` the table is managed: its data lives in the
    database's folder and goes with the table when it is dropped.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {provider}{part}{loc}")


def insert_rows(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Batch append matched by column name, not by position."""
    view = f"_insert_{run_id()}"
    df.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


ROWS_PER_FILE = 1_000_000


def write_partitioned(df: DataFrame, path: str, by: list[str], split_by: list[str] | None = None,
                      rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a table with one folder per value of ``by``, so filters on it prune files.

    Rows are range-partitioned on ``by`` and then ``split_by``, so each value's
    rows go to a few neighbouring tasks and a value holding a large share of
    the rows is still split across tasks; files hold about ``rows_per_file``
    rows.
    """
    n = max(1, -(-df.count() // rows_per_file))
    keys = [*by, *(split_by or [])]
    df.repartitionByRange(n, *keys).write.mode("errorifexists").partitionBy(*by).parquet(path)


def drop_table(spark: SparkSession, name: str) -> bool:
    """Drop a table if it exists; returns whether it existed.

    A managed table's data folder goes with it; an external table's files
    belong to whoever wrote them and stay.
    """
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed


def _partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def location(spark: SparkSession, table: str) -> str:
    """The folder that the catalog has for a table now; schema changes and rebuilds move it."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def rewrite_table(spark: SparkSession, table: str, rows: DataFrame) -> str:
    """Replace a table's contents with ``rows`` written to a new sibling folder.

    The catalog entry is recreated over the new folder with the same
    partitioning; returns the new folder.
    """
    parts = _partition_columns(spark, table)
    folder = f"{location(spark, table).rstrip('/')}_{run_id()}"
    writer = rows.write.mode("errorifexists")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(folder)
    # Column types come from the rows, not from partition folder names read back.
    schema = rows.schema
    ordered = T.StructType([f for f in schema.fields if f.name not in parts] + [schema[p] for p in parts])
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ensure_table(spark, table, ordered, folder, partitioned_by=parts or None)
    if parts:
        spark.catalog.recoverPartitions(table)
    return folder


def add_column(spark: SparkSession, table: str, name: str, dtype: str, fill: Column | None = None) -> None:
    """Add a column as the last data column.

    Without ``fill`` existing rows read null (a metadata change only); with
    ``fill`` existing rows are back-filled from that expression.
    """
    if fill is None:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{name}` {dtype})")
        return
    current = spark.table(table)
    parts = _partition_columns(spark, table)
    data_cols = [c for c in current.columns if c not in parts]
    rewrite_table(spark, table, current.select(*data_cols, fill.cast(dtype).alias(name), *parts))


def drop_column(spark: SparkSession, table: str, name: str) -> None:
    """Remove a column, keeping every row (Parquet tables are rewritten)."""
    rewrite_table(spark, table, spark.table(table).drop(name))

"""Replay a stored table version by version as a stream.

The table is written as files that each hold a contiguous run of versions
(``batch_id``), about ``rows_per_file`` rows each, and the files are given
modification times in version order.  A file stream takes the oldest files
first, so versions arrive in order, a few files per micro-batch.

Every micro-batch opens and commits each partition of the state, however few
rows it has.  So a long history is replayed in larger micro-batches and not in
more of them, and its state has no more partitions than they need.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.files import set_modification_times

ROWS_PER_FILE = 1_000_000
MOST_BATCHES = 8


def stage_versions(rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE, by: str = "batch_id") -> list[str]:
    """Write ``rows`` to ``folder`` in files of whole, contiguous version runs, ordered for replay.

    Range partitioning on ``by`` never splits a version and gives each file a
    contiguous run of versions; any other column can stand for the version.
    """
    spark = rows.sparkSession
    files = max(1, -(-rows.count() // rows_per_file))
    rows.repartitionByRange(files, by).sortWithinPartitions(by).write.mode(
        "errorifexists"
    ).parquet(folder)
    first = (
        spark.read.parquet(folder).groupBy(F.input_file_name().alias("file"))
        .agg(F.min(by).alias("first_version")).collect()
    )
    ordered = [r["file"] for r in sorted(first, key=lambda r: r["first_version"])]
    start_ms = int(time.time() * 1000) - 1000 * (len(ordered) + 1)
    set_modification_times(spark, ordered, start_ms)
    return ordered


def read_versions(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """The staged versions as a stream, ``files_per_batch`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay(rows: DataFrame, folder: str, rows_per_file: int = ROWS_PER_FILE, by: str = "batch_id",
           most_batches: int = MOST_BATCHES) -> tuple[DataFrame, int]:
    """Stage ``rows`` in ``folder`` and stream them from there in at most ``most_batches`` micro-batches.

    Also gives the partitions that the stream's shuffles and state need: one for
    each file of a micro-batch, and enough for all cores.
    """
    files = stage_versions(rows, folder, rows_per_file, by)
    files_per_batch = max(1, -(-len(files) // most_batches))
    partitions = max(files_per_batch, rows.sparkSession.sparkContext.defaultParallelism)
    return read_versions(rows.sparkSession, folder, rows.schema, files_per_batch), partitions

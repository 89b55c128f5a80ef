"""Table versions as queries over the ``batch_id`` and ``committed_at`` lineage columns.

Each append commits one ``batch_id``; a version exists when it added rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_BLOCK = 100_000


def list_snapshots(silver: DataFrame) -> DataFrame:
    """One row per version: its commit time and the rows it added."""
    return silver.groupBy("batch_id").agg(
        F.max("committed_at").alias("committed_at"), F.count(F.lit(1)).alias("added_rows")
    )


def table_history(silver: DataFrame, block: int = VERSION_BLOCK) -> DataFrame:
    """Versions in order, each with its parent: the greatest smaller existing version.

    Versions are ordered within blocks of ``block`` ids and the last version
    of earlier blocks is carried in from a per-block summary, so no task
    holds the whole history.
    """
    versions = list_snapshots(silver).select("batch_id", "committed_at").withColumn(
        "_blk", F.floor(F.col("batch_id") / block)
    )
    within = versions.withColumn("_in", F.lag("batch_id").over(Window.partitionBy("_blk").orderBy("batch_id")))
    per_block = versions.groupBy("_blk").agg(F.max("batch_id").alias("_last"))
    carried = per_block.select(
        "_blk", F.max("_last").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    joined = within.join(carried, "_blk")
    return joined.select("batch_id", "committed_at", F.coalesce("_in", "_carry").alias("parent_id"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out: str, block: int = VERSION_BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` over rows with a smaller ``order_col``.

    Computed within blocks of ``block`` order values, with the maximum of all
    earlier blocks carried in from a per-block summary.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / block))
    earlier = Window.partitionBy("_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_in", F.max(value_col).over(earlier))
    per_block = blocked.groupBy("_blk").agg(F.max(value_col).alias("_bmax"))
    carried = per_block.select(
        "_blk", F.max("_bmax").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    return within.join(carried, "_blk").withColumn(out, F.greatest("_in", "_carry")).drop("_blk", "_in", "_carry")


def version_summary(silver: DataFrame) -> DataFrame:
    """One row per version: its rows and its latest snapshot time."""
    return silver.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.max("timestamp").alias("max_ts"))


def version_watermarks(versions: DataFrame, lateness_s: int) -> DataFrame:
    """Per version, the event-time watermark its rows meet: ``lateness_s`` before the
    latest snapshot time of all earlier versions (null for the first)."""
    prior = running_max_before(versions.select("batch_id", "max_ts"), "batch_id", "max_ts", "_prior")
    return prior.select(
        "batch_id", (F.col("_prior") - F.make_interval(secs=F.lit(lateness_s))).alias("version_watermark")
    )


def read_as_of(silver: DataFrame, version: int) -> DataFrame:
    """The table as it was right after ``version`` was committed.

    On a table partitioned by ``batch_id`` the filter prunes partitions; on a
    plain Parquet table it is pushed to the scan and skips row groups.
    """
    return silver.where(F.col("batch_id") <= F.lit(version))

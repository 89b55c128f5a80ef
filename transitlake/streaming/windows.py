"""Event-time window counts over the silver stream, tolerant of late snapshots.

Each silver version's rows meet the watermark of their version: the allowed
lateness before the latest snapshot time of all earlier versions.  A row is
dropped when its window has ended by then; Spark's own late-row filter is not
relied on, since it uses the watermark of the micro-batch before.  The
version watermarks come from a small table with one row per version, joined
to the stream, so several versions may share a micro-batch without changing
the result.  The counts are Spark's native streaming aggregation with a
watermark on the snapshot time, which releases a window's state once the
window has closed; Spark's watermark never runs ahead of the version
watermarks, so no window is released while a later row may still count.
Updated windows go to a changelog, one partition per micro-batch (replaced
when a batch is replayed); a window's value is its latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlake.functions.geo import GRID_CELL_DEG, grid_cell, has_fix
from transitlake.operators.versions import version_watermarks
from transitlake.session import SHUFFLE_PARTITIONS, settings

LATENESS = "10 minutes"
LATENESS_S = 600
BROADCAST_LIMIT_ROWS = 1_000_000


def with_version_watermark(silver: DataFrame, watermarks: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Stream rows with their version's watermark, and Spark's watermark on ``timestamp``.

    The watermark table is broadcast when its counted size allows.
    """
    small = watermarks.count() <= BROADCAST_LIMIT_ROWS
    side = F.broadcast(watermarks) if small else watermarks
    return silver.withWatermark("timestamp", lateness).join(side, "batch_id", "left")


def lake_watermarks(spark: SparkSession, versions_table: str, lateness_s: int = LATENESS_S) -> DataFrame:
    """Version watermarks from the refine sink's versions table (one row per version)."""
    return version_watermarks(spark.table(versions_table), lateness_s)


def _in_time(w: str = "w") -> F.Column:
    return F.col("version_watermark").isNull() | (F.col(f"{w}.end") > F.col("version_watermark"))


def route_window_counts(silver: DataFrame, watermarks: DataFrame, width: str = "5 minutes",
                        lateness: str = LATENESS) -> DataFrame:
    """Observations and mean speed per route in tumbling event-time windows."""
    framed = with_version_watermark(silver, watermarks, lateness).select(
        F.window("timestamp", width).alias("w"), "transport", "route", "speed", "version_watermark"
    )
    counts = framed.where(_in_time()).groupBy("w", "transport", "route").agg(
        F.count(F.lit(1)).alias("observations"), F.avg("speed").alias("mean_speed")
    )
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "transport", "route", "observations", "mean_speed")


def grid_sliding_counts(silver: DataFrame, watermarks: DataFrame, width: str = "10 minutes", slide: str = "5 minutes",
                        lateness: str = LATENESS, cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """Observations per grid cell in sliding event-time windows."""
    located = silver.where(has_fix(F.col("longitude"), F.col("latitude")))
    framed = with_version_watermark(located, watermarks, lateness).select(
        F.window("timestamp", width, slide).alias("w"),
        grid_cell(F.col("longitude"), cell_deg).alias("cell_x"),
        grid_cell(F.col("latitude"), cell_deg).alias("cell_y"),
        "version_watermark",
    )
    counts = framed.where(_in_time()).groupBy("w", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("observations"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "cell_x", "cell_y", "observations")


class ChangelogSink:
    """``foreachBatch`` writer appending each micro-batch's updated rows as partition ``_epoch``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        (
            batch.withColumn("_epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_epoch").parquet(self.path)
        )


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def run_update_query(aggregated: DataFrame, changelog: str, checkpoint: str, trigger: dict | None = None,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Start the aggregation in update mode, writing each micro-batch to the changelog.

    Micro-batches without new rows are not run: in update mode they would
    only release state, which the next batch with rows does anyway.
    ``state_partitions`` sets how many state partitions a new checkpoint gets
    (the session's shuffle partitions by default); a restart keeps the
    checkpoint's own number.
    """
    wanted = {NO_DATA_BATCHES: "false"} | ({SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {})
    with settings(aggregated.sparkSession, wanted):
        return (
            aggregated.writeStream.outputMode("update")
            .foreachBatch(ChangelogSink(changelog))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start()
        )


def current_values(spark: SparkSession, changelog: str, keys: list[str]) -> DataFrame:
    """Each key's row from the latest micro-batch that updated it."""
    log = spark.read.parquet(changelog)
    latest = Window.partitionBy(*keys).orderBy(F.col("_epoch").desc())
    return log.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1).drop("_rn", "_epoch")

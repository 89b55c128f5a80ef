"""A current-state table: each vehicle's latest observation, merged per micro-batch.

Each micro-batch reduces its rows to one candidate per vehicle, merges them
with the previous state version and writes the merged state as a new
version (replaced if the batch is replayed).  The order that decides
"latest" is total, so a late row never overwrites a newer one and the result
does not depend on how rows were split into micro-batches.  The state holds
one row per vehicle, so it stays as small as the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.sources.files import names

STATE_COLUMNS = ["vehicle_number", "transport", "route", "longitude", "latitude", "speed", "delay_seconds",
                 "timestamp", "measurement_time"]
ORDER_COLUMNS = ["timestamp", "measurement_time", "batch_id", "message_id", "line_no"]
# Rows equal in all of the above are ordered by their values, so the choice never depends on arrival.
TIE_COLUMNS = ["transport", "route", "longitude", "latitude", "speed", "delay_seconds"]


def latest_per_vehicle(rows: DataFrame) -> DataFrame:
    """One row per vehicle: greatest timestamp, fix time (nulls lowest), batch, message, line."""
    order = F.struct(*[F.col(c) for c in ORDER_COLUMNS + TIE_COLUMNS])
    fields = [c for c in dict.fromkeys(STATE_COLUMNS + ORDER_COLUMNS) if c != "vehicle_number"]
    payload = F.struct(*[F.col(c) for c in fields])
    best = rows.where(F.col("vehicle_number").isNotNull()).groupBy("vehicle_number").agg(
        F.max_by(payload, order).alias("_r")
    )
    return best.select("vehicle_number", "_r.*")


def _versions(spark: SparkSession, path: str) -> list[int]:
    """The stored versions, read off their folders' names."""
    return [int(name.removeprefix("_epoch=")) for name in names(spark, path) if name.startswith("_epoch=")]


def _version(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    return spark.read.parquet(f"{path}/_epoch={epoch}")


class StateMerger:
    """``foreachBatch`` merge of a micro-batch into the state versions under ``path``."""

    def __init__(self, path: str):
        self.path = path

    def previous(self, spark: SparkSession, epoch: int) -> DataFrame | None:
        older = [v for v in _versions(spark, self.path) if v < epoch]
        return _version(spark, self.path, max(older)) if older else None

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        candidates = latest_per_vehicle(batch)
        prev = self.previous(spark, epoch)
        merged = latest_per_vehicle(candidates.unionByName(prev)) if prev is not None else candidates
        (
            merged.withColumn("_epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("_epoch").parquet(self.path)
        )


def current_state(spark: SparkSession, path: str) -> DataFrame:
    """The latest state version."""
    return _version(spark, path, max(_versions(spark, path))).select(*STATE_COLUMNS)

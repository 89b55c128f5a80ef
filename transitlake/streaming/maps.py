"""Keep the live map's point table current from the landed stream.

Instead of rereading all history every second, new bronze messages are
refined and their points appended once a second by a file sink, which is
exactly-once through its commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlake.functions.geo import make_point
from transitlake.operators.refine import refine_silver

MAP_POINT_COLUMNS = ["message_id", "line_no", "vehicle_id", "timestamp", "geometry", "x", "y"]


def map_points_from_bronze(bronze: DataFrame) -> DataFrame:
    """One point per refined observation with a vehicle and both coordinates."""
    silver = refine_silver(bronze)
    located = silver.where(
        F.col("vehicle_number").isNotNull() & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    )
    pts = located.select(
        "message_id", "line_no", F.col("vehicle_number").alias("vehicle_id"), "timestamp",
        make_point(F.col("longitude"), F.col("latitude")).alias("geometry"),
    )
    return pts.select(*MAP_POINT_COLUMNS[:5], F.col("geometry.x").alias("x"), F.col("geometry.y").alias("y"))


def refresh_map_points(bronze: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append new map points to ``path`` about once a second (or as ``trigger`` says)."""
    return (
        map_points_from_bronze(bronze).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )

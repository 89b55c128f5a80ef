"""How far stored map points lie from where the feed last saw their vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geo import has_fix, haversine_m

TOLERANCE_S = 600
# Length of a stretch of time that one vehicle is handled in, as a multiple of the tolerance.
STRETCH_TOLERANCES = 6


def map_drift(points: DataFrame, silver: DataFrame, tolerance_s: int = TOLERANCE_S) -> DataFrame:
    """(id, vehicle_id, observed_at, drift_m) for each map point (id, vehicle_id, timestamp, x, y).

    A point meets its vehicle's latest observation that is not later and at most
    ``tolerance_s`` older; of several at that time the nearest counts.
    Vehicles are dealt out by stretches of time, so no vehicle's history is in one
    task.  A stretch is several times the tolerance, and only the observations
    within the tolerance of its end are also copied to the next.
    """
    stretch = lambda t, later_s=0: F.floor((F.unix_seconds(t) + later_s) / (STRETCH_TOLERANCES * tolerance_s))
    seen = silver.where(F.col("vehicle_number").isNotNull() & has_fix(F.col("longitude"), F.col("latitude")))
    place = F.struct(F.col("longitude").cast("double").alias("x"), F.col("latitude").cast("double").alias("y"))
    seen = seen.groupBy(F.col("vehicle_number").alias("vehicle_id"), "timestamp").agg(F.collect_set(place).alias("places"))
    seen = seen.select("vehicle_id", "timestamp", F.struct(F.col("timestamp").alias("at"), "places").alias("seen"), F.explode(F.sequence(stretch("timestamp"), stretch("timestamp", tolerance_s))).alias("stretch"))
    given = points.select("id", "vehicle_id", F.col("timestamp").cast("timestamp").alias("timestamp"), "x", "y").withColumn("stretch", stretch("timestamp"))
    order = Window.partitionBy("vehicle_id", "stretch").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = given.withColumn("point", F.lit(True)).unionByName(seen, allowMissingColumns=True).withColumn("seen", F.last("seen", True).over(order)).where("point")
    near = F.unix_micros("timestamp") - F.unix_micros("seen.at") <= tolerance_s * 1_000_000
    distances = F.transform("seen.places", lambda p: haversine_m(p["y"], p["x"], F.col("y"), F.col("x")))
    return both.select(
        "id", "vehicle_id", F.when(near, F.col("seen.at")).alias("observed_at"),
        F.when(near & has_fix(F.col("x"), F.col("y")), F.array_min(distances)).alias("drift_m"),
    )

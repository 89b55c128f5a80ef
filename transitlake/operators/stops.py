"""Where time goes on the way: dwells at stops, travel between stops, delay along trips.

Stops are the clusters of standing positions (``clusters``) of the same rows.
Repeated rows are folded before any shuffle that orders a trip, and a window
holds one trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geo import has_fix
from transitlake.functions.localtime import fix_instant, local_hour
from transitlake.operators.clusters import clustered_points
from transitlake.operators.sequences import stop_dwell_sessions


def _with_fix_time(observations: DataFrame) -> DataFrame:
    """Rows of known trips with the instant of their fix; rows without one are left out."""
    fix_time = fix_instant(F.col("timestamp"), F.col("measurement_time"))
    return observations.where(F.col("trip_id").isNotNull()).withColumn("fix_time", fix_time).where("fix_time is not null")


def _position() -> list[F.Column]:
    return [F.col("longitude").cast("double").alias("lon"), F.col("latitude").cast("double").alias("lat")]


def stop_dwell_by_cluster(observations: DataFrame) -> DataFrame:
    """Dwells of standing vehicles per stop cluster and local hour of day, with the cluster's rank by mean dwell.

    A dwell belongs to the cluster that holds a position of its first
    observation, the smallest such position if there are several.
    """
    points = clustered_points(observations)
    dwells = stop_dwell_sessions(observations).select("vehicle_number", F.col("dwell_start").alias("timestamp"), "dwell_end")
    first = observations.select("vehicle_number", "timestamp", *_position()).distinct()
    placed = dwells.join(first, ["vehicle_number", "timestamp"]).join(points, ["lon", "lat"])
    anchor = F.min_by(F.struct("anchor_lon", "anchor_lat"), F.struct("lon", "lat"))
    placed = placed.groupBy("vehicle_number", "timestamp", "dwell_end").agg(anchor.alias("anchor"))
    seconds = F.unix_seconds("dwell_end") - F.unix_seconds("timestamp")
    hours = placed.groupBy("anchor.anchor_lon", "anchor.anchor_lat", local_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("dwells"), F.count_distinct("vehicle_number").alias("vehicles"),
        F.sum(seconds).alias("total_seconds"),
    ).withColumn("mean_seconds", F.col("total_seconds") / F.col("dwells"))
    rank = F.rank().over(Window.partitionBy("hour").orderBy(F.desc("mean_seconds")))
    return hours.withColumn("congestion_rank", rank.cast("bigint"))


def stop_travel_times(observations: DataFrame) -> DataFrame:
    """Number and duration of the runs between each two stop clusters that trips visit one after the other.

    A run lasts from a trip's last halt in one cluster to its next halt, in another cluster.
    """
    halts = _with_fix_time(observations.where("speed = 0")).select("trip_id", "fix_time", *_position()).distinct()
    halts = halts.join(clustered_points(observations), ["lon", "lat"])
    order = Window.partitionBy("trip_id").orderBy("fix_time", "lon", "lat")
    before = lambda c: F.lag(c).over(order)
    steps = halts.select(
        before("anchor_lon").alias("from_lon"), before("anchor_lat").alias("from_lat"),
        F.col("anchor_lon").alias("to_lon"), F.col("anchor_lat").alias("to_lat"),
        (F.unix_seconds("fix_time") - F.unix_seconds(before("fix_time"))).alias("seconds"),
    )
    runs = steps.where("from_lon <> to_lon or from_lat <> to_lat")
    return runs.groupBy("from_lon", "from_lat", "to_lon", "to_lat").agg(
        F.count(F.lit(1)).alias("runs"), F.min("seconds").alias("min_seconds"),
        F.median("seconds").alias("median_seconds"), F.max("seconds").alias("max_seconds"),
    )


def trip_delay_progression(observations: DataFrame) -> DataFrame:
    """How each trip's delay changed from one fix to the next, and where.

    Several snapshots may report one fix; its smallest delay and position count.
    """
    position = F.when(has_fix(F.col("longitude"), F.col("latitude")), F.struct("longitude", "latitude"))
    fixes = _with_fix_time(observations.where("delay_seconds is not null")).groupBy("trip_id", "fix_time").agg(
        F.min("delay_seconds").alias("delay"), F.min(position).alias("position")
    )
    order = Window.partitionBy("trip_id").orderBy("fix_time")
    before = fixes.select("*", *(F.lag(c).over(order).alias(f"last_{c}") for c in ("fix_time", "delay", "position")))
    return before.where("last_fix_time is not null").select(
        "trip_id", F.col("last_fix_time").alias("from_time"), F.col("fix_time").alias("to_time"),
        F.col("last_position.longitude").alias("from_longitude"), F.col("last_position.latitude").alias("from_latitude"),
        F.col("position.longitude").alias("to_longitude"), F.col("position.latitude").alias("to_latitude"),
        F.col("last_delay").alias("from_delay"), F.col("delay").alias("to_delay"),
        (F.col("delay").cast("bigint") - F.col("last_delay")).alias("delay_change"),
    )


def observed_timetable(observations: DataFrame) -> DataFrame:
    """How long after its start a trip usually reaches each stop, per route, direction and hour of its start.

    A trip reaches a stop with its first halt there.  Fixes count in seconds
    of the service day, so one below the start time belongs to the day after.
    """
    route = ["transport", "route", "direction_type"]
    known = F.col("trip_id").isNotNull() & F.col("measurement_time").between(0, 86_399) & F.col("trip_start_minutes").between(0, 1_439)
    for c in route:
        known &= F.col(c).isNotNull()
    offset = F.pmod(F.col("measurement_time") - 60 * F.col("trip_start_minutes"), F.lit(86_400))
    halts = observations.where((F.col("speed") == 0) & known).select(*route, "trip_id", "trip_start_minutes", offset.alias("offset"), *_position())
    # Folded by position first, so that long halts cross the shuffle once.
    halts = halts.groupBy(*route, "trip_id", "trip_start_minutes", "lon", "lat").agg(F.min("offset").alias("offset"))
    reached = halts.join(clustered_points(observations), ["lon", "lat"]).groupBy(
        *route, "trip_id", "trip_start_minutes", "anchor_lon", "anchor_lat"
    ).agg(F.min("offset").alias("offset"))
    hour = F.floor(F.col("trip_start_minutes") / 60).cast("int").alias("hour")
    stops = reached.groupBy(*route, hour, "anchor_lon", "anchor_lat").agg(
        F.count(F.lit(1)).alias("trips"), F.median("offset").alias("median_offset")
    )
    order = Window.partitionBy(*route, "hour").orderBy("median_offset", "anchor_lon", "anchor_lat")
    return stops.select(*route, "hour", F.row_number().over(order).alias("stop_no"), "anchor_lon", "anchor_lat", "trips", "median_offset")

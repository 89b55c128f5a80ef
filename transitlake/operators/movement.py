"""Movement of vehicles and trips: fix times, distances, headings, trip paths.

Windows are partitioned by vehicle and UTC day (a day of one vehicle is a
bounded number of snapshots), and per-trip groups are bounded by a trip's
length, so no task holds an unbounded history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geo import angle_between, haversine_m, has_fix, initial_bearing
from transitlake.functions.localtime import fix_instant, utc_date

STALE_AFTER_S = 120
MIN_MOVE_M = 50.0
HEADING_TOLERANCE_DEG = 90.0

FIX_COLUMNS = ["vehicle_number", "timestamp", "measurement_time", "longitude", "latitude"]


def fix_timestamps(silver: DataFrame) -> DataFrame:
    """Each observation's GPS fix time as a real instant, and its age at the snapshot."""
    rows = silver.where(F.col("measurement_time").isNotNull())
    fix_time = fix_instant(F.col("timestamp"), F.col("measurement_time"))
    out = rows.select("message_id", "line_no", "timestamp", "measurement_time", fix_time.alias("fix_time"),
                      "vehicle_number", "route")
    return out.withColumn("age_seconds", F.unix_seconds("timestamp") - F.unix_seconds("fix_time"))


def stale_fixes(silver: DataFrame, older_than_s: int = STALE_AFTER_S) -> DataFrame:
    """Observations whose fix is more than ``older_than_s`` older than their snapshot."""
    fixes = fix_timestamps(silver)
    return fixes.where(F.col("age_seconds") > older_than_s).select(
        "message_id", "line_no", "vehicle_number", "route", "timestamp", "fix_time", "age_seconds"
    )


def _fixes(silver: DataFrame) -> DataFrame:
    """Located rows of known vehicles with their UTC day.

    Callers de-duplicate fixes before windowing, so repeated copies fold
    map-side and the window over a vehicle's day sees distinct fixes only.
    """
    usable = silver.where(has_fix(F.col("longitude"), F.col("latitude")) & F.col("vehicle_number").isNotNull())
    return usable.withColumn("service_date", utc_date(F.col("timestamp")))


def _fix_order() -> Window:
    return Window.partitionBy("vehicle_number", "service_date").orderBy(
        F.col("timestamp"), F.col("measurement_time").asc_nulls_first(), F.col("longitude"), F.col("latitude")
    )


def _with_previous_fix(fixes: DataFrame) -> DataFrame:
    w = _fix_order()
    return fixes.select(
        "*",
        F.lag("longitude").over(w).alias("prev_lon"),
        F.lag("latitude").over(w).alias("prev_lat"),
    )


def _dbl(name: str) -> F.Column:
    return F.col(name).cast("double")


def _segment_m() -> F.Column:
    return haversine_m(_dbl("prev_lat"), _dbl("prev_lon"), _dbl("latitude"), _dbl("longitude"))


def vehicle_daily_distance(silver: DataFrame) -> DataFrame:
    """Metres each vehicle covered per UTC day along its consecutive distinct fixes."""
    fixes = _fixes(silver).select(*FIX_COLUMNS, "service_date").distinct()
    seg = _with_previous_fix(fixes).withColumn("seg", F.coalesce(_segment_m(), F.lit(0.0)))
    return seg.groupBy("vehicle_number", "service_date").agg(
        F.count(F.lit(1)).alias("fixes"), F.sum("seg").alias("distance_m")
    )


def heading_mismatch(silver: DataFrame) -> DataFrame:
    """Observations whose heading is more than 90 degrees off the direction moved.

    The direction moved is the initial great-circle bearing from the previous
    fix of the same vehicle and day, counted only after a move of 50 m or more.
    """
    fixes = _fixes(silver).groupBy(*FIX_COLUMNS, "service_date").agg(
        F.collect_set("azimuth").alias("azimuths")
    )
    seg = _with_previous_fix(fixes).where(F.col("prev_lon").isNotNull())
    moved = seg.where(_segment_m() >= MIN_MOVE_M).withColumn(
        "bearing", initial_bearing(_dbl("prev_lat"), _dbl("prev_lon"), _dbl("latitude"), _dbl("longitude"))
    )
    per_heading = moved.select(
        "vehicle_number", "timestamp", "measurement_time", "bearing", F.explode("azimuths").alias("azimuth")
    ).withColumn("diff", angle_between(F.col("azimuth").cast("double"), F.col("bearing")))
    off = per_heading.where(F.col("diff") > HEADING_TOLERANCE_DEG)
    keys = ["vehicle_number", "timestamp", "measurement_time", "azimuth"]
    return off.groupBy(*keys).agg(F.max_by(F.struct("bearing", "diff"), F.col("diff")).alias("_m")).select(
        *keys, F.col("_m.bearing").alias("bearing"), F.col("_m.diff").alias("diff")
    )


def trip_summary(silver: DataFrame) -> DataFrame:
    """Per trip: vehicle, first and last sighting, delay range and how delay developed."""
    rows = silver.where(F.col("trip_id").isNotNull())
    delay = F.col("delay_seconds")
    has_delay = delay.isNotNull()
    first = F.min(F.when(has_delay, F.struct(F.col("timestamp"), F.col("measurement_time"), delay.alias("d"))))
    last = F.max(F.when(has_delay, F.struct(F.col("timestamp"), F.col("measurement_time"), (-delay).alias("d"))))
    out = rows.groupBy("trip_id", "transport", "route").agg(
        F.max("vehicle_number").alias("vehicle_number"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        first.alias("_first"),
        last.alias("_last"),
    )
    return out.select(
        "trip_id", "transport", "route", "vehicle_number", "first_seen", "last_seen", "observations",
        "min_delay", "max_delay",
        F.col("_first.d").alias("first_delay"),
        (-F.col("_last.d")).alias("last_delay"),
    )


def trip_trajectories(silver: DataFrame) -> DataFrame:
    """Each trip's ordered path of distinct (timestamp, fix time, position) points."""
    pts = silver.where(has_fix(F.col("longitude"), F.col("latitude")) & F.col("trip_id").isNotNull())
    point_cols = ["timestamp", "measurement_time", "longitude", "latitude"]
    distinct_pts = pts.select("trip_id", *point_cols).dropDuplicates()
    return distinct_pts.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct(*point_cols))).alias("path")
    )


def vehicle_daily_utilization(silver: DataFrame) -> DataFrame:
    """Per vehicle and UTC day: first and last sighting, snapshots, observations,
    standing snapshots and distance covered.

    A snapshot is standing as in the dwell report (speed 0 and no other speed).
    Both inputs are keyed by vehicle and day; the join is a shuffled sort-merge join.
    """
    speed = F.col("speed")
    rows = silver.where(F.col("vehicle_number").isNotNull()).withColumn("service_date", utc_date(F.col("timestamp")))
    per_snapshot = rows.groupBy("vehicle_number", "service_date", "timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.count_if(speed == 0) > 0) & (F.count_if(speed.isNotNull() & (speed != 0)) == 0)).alias("standing"),
    )
    per_day = per_snapshot.groupBy("vehicle_number", "service_date").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"), F.sum("n").alias("observations"),
        F.count_if("standing").alias("standing_snapshots"),
    )
    distance = vehicle_daily_distance(silver).select("vehicle_number", "service_date", "distance_m")
    out = per_day.join(distance.hint("merge"), ["vehicle_number", "service_date"], "left")
    return out.withColumn("distance_m", F.coalesce("distance_m", F.lit(0.0)))

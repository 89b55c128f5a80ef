"""Jobs over whole traced service days: dwells at stops, travel between stops, delay along trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import speed_profile, stops
from transitlake.plans.movement import FIX_TIMES
from transitlake.plans.observations import STOP_DWELL_SESSIONS_SQL
from transitlake.plans.spatial import STOP_POINTS
from transitlake.session import use_utc
from transitlake.sources.tables import read_table


def traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traced vehicles' observations, with the session zone pinned to UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, "vehicle_traces")


def stop_dwell_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell time per discovered stop and hour of day, to rank congested stops."""
    return stops.stop_dwell_by_cluster(traces(spark, data_dir))


def route_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed along each route's path by hour of day, to find slow segments."""
    return speed_profile.route_speed_profile(traces(spark, data_dir))


def stop_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel times between consecutive stops over all trips, as the basis of a realistic timetable."""
    return stops.stop_travel_times(traces(spark, data_dir))


def trip_delay_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay change between consecutive fixes of each trip, to locate where delay is gained."""
    return stops.trip_delay_progression(traces(spark, data_dir))


def observed_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timetable that vehicles keep in fact: the usual time from a trip's start to each stop, by route and hour."""
    return stops.observed_timetable(traces(spark, data_dir))


_POINTS = STOP_POINTS.replace("silver_gps", "vehicle_traces") + """,
anchored AS (SELECT lon, lat, min((lon, lat)) OVER (PARTITION BY label) AS anchor
             FROM pts QUALIFY count(*) OVER (PARTITION BY label) >= 20)"""

STOP_DWELL_BY_CLUSTER_SQL = _POINTS + f""",
dwells AS ({STOP_DWELL_SESSIONS_SQL.replace("silver_gps", "vehicle_traces")}),
placed AS (SELECT d.vehicle_number, d.dwell_start, d.dwell_end, arg_min(a.anchor, (a.lon, a.lat)) AS anchor
           FROM dwells d JOIN vehicle_traces t ON t.vehicle_number = d.vehicle_number AND t.timestamp = d.dwell_start
           JOIN anchored a ON a.lon = CAST(t.longitude AS DOUBLE) AND a.lat = CAST(t.latitude AS DOUBLE) GROUP BY ALL),
hours AS (SELECT anchor[1] AS anchor_lon, anchor[2] AS anchor_lat, hour(timezone('Europe/Vilnius', dwell_start)) AS hour,
                 count(*) AS dwells, count(DISTINCT vehicle_number) AS vehicles,
                 CAST(sum(epoch(dwell_end) - epoch(dwell_start)) AS BIGINT) AS total_seconds FROM placed GROUP BY ALL)
SELECT *, total_seconds / dwells AS mean_seconds,
       rank() OVER (PARTITION BY hour ORDER BY total_seconds / dwells DESC) AS congestion_rank FROM hours
"""

_TIMES = FIX_TIMES.replace("silver_gps", "vehicle_traces")

STOP_TRAVEL_TIMES_SQL = _POINTS + f""",
fixes AS ({_TIMES}),
halts AS (SELECT DISTINCT trip_id, fix_time, lon, lat, anchor FROM fixes
          JOIN anchored ON lon = CAST(longitude AS DOUBLE) AND lat = CAST(latitude AS DOUBLE)
          WHERE speed = 0 AND trip_id IS NOT NULL AND fix_time IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY fix_time, lon, lat) AS i FROM halts),
runs AS (SELECT a.anchor AS a, b.anchor AS b, CAST(epoch(b.fix_time) - epoch(a.fix_time) AS BIGINT) AS s
         FROM numbered a JOIN numbered b ON a.trip_id = b.trip_id AND b.i = a.i + 1 WHERE a.anchor <> b.anchor)
SELECT a[1] AS from_lon, a[2] AS from_lat, b[1] AS to_lon, b[2] AS to_lat, count(*) AS runs,
       min(s) AS min_seconds, median(s) AS median_seconds, max(s) AS max_seconds FROM runs GROUP BY a, b
"""

TRIP_DELAY_PROGRESSION_SQL = f"""
WITH fixes AS (
  SELECT trip_id, fix_time, min(delay_seconds) AS delay,
         min((longitude, latitude)) FILTER (WHERE longitude IS NOT NULL AND latitude IS NOT NULL
                                            AND NOT (longitude = 0 AND latitude = 0)) AS p
  FROM ({_TIMES}) WHERE trip_id IS NOT NULL AND delay_seconds IS NOT NULL AND fix_time IS NOT NULL GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY fix_time) AS i FROM fixes)
SELECT b.trip_id, a.fix_time AS from_time, b.fix_time AS to_time, a.p[1] AS from_longitude, a.p[2] AS from_latitude,
       b.p[1] AS to_longitude, b.p[2] AS to_latitude, a.delay AS from_delay, b.delay AS to_delay,
       CAST(b.delay AS BIGINT) - a.delay AS delay_change
FROM numbered a JOIN numbered b ON a.trip_id = b.trip_id AND b.i = a.i + 1
"""

OBSERVED_TIMETABLE_SQL = _POINTS + """,
reached AS (SELECT transport, route, direction_type, trip_id, trip_start_minutes, anchor,
                   min((measurement_time - 60 * trip_start_minutes + 86400) % 86400) AS o
            FROM vehicle_traces JOIN anchored ON lon = CAST(longitude AS DOUBLE) AND lat = CAST(latitude AS DOUBLE)
            WHERE speed = 0 AND measurement_time BETWEEN 0 AND 86399 AND trip_start_minutes BETWEEN 0 AND 1439
              AND trip_id IS NOT NULL AND transport IS NOT NULL AND route IS NOT NULL AND direction_type IS NOT NULL
            GROUP BY ALL),
stops AS (SELECT transport, route, direction_type, trip_start_minutes // 60 AS hour, anchor, count(*) AS trips, median(o) AS m
          FROM reached GROUP BY ALL)
SELECT transport, route, direction_type, hour,
       row_number() OVER (PARTITION BY transport, route, direction_type, hour ORDER BY m, anchor) AS stop_no,
       anchor[1] AS anchor_lon, anchor[2] AS anchor_lat, trips, m AS median_offset FROM stops
"""

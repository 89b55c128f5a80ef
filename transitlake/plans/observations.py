"""Jobs over the silver observations: fleet, routes, delays, speeds and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import observations as O
from transitlake.operators import sequences as S
from transitlake.session import use_utc
from transitlake.sources.tables import read_table


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver observations, as a batch, with the session zone pinned to UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, "silver_gps")


def fleet_size_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles in service and lines per snapshot and transport mode."""
    return O.fleet_size_per_snapshot(silver(spark, data_dir))


FLEET_SIZE_PER_SNAPSHOT_SQL = """
SELECT timestamp, transport, count(DISTINCT vehicle_number) AS vehicles, count(*) AS lines
FROM silver_gps GROUP BY timestamp, transport
"""


def route_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly observations, vehicles, mean speed and mean delay per route."""
    return O.route_hourly_stats(silver(spark, data_dir))


ROUTE_HOURLY_STATS_SQL = """
SELECT transport, route, date_trunc('hour', timestamp) AS hour, count(*) AS observations,
       count(DISTINCT vehicle_number) AS vehicles, avg(speed) AS mean_speed, avg(delay_seconds) AS mean_delay
FROM silver_gps GROUP BY ALL
"""


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of observations running on time per route and local service day."""
    return O.on_time_performance(silver(spark, data_dir))


ON_TIME_PERFORMANCE_SQL = """
SELECT transport, route, CAST(timezone('Europe/Vilnius', timestamp) AS DATE) AS service_date,
       count(*) AS rated,
       count(*) FILTER (WHERE delay_seconds BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (WHERE delay_seconds BETWEEN -60 AND 300) / count(*) AS share
FROM silver_gps WHERE delay_seconds IS NOT NULL GROUP BY ALL
"""


def top_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with the highest mean delay over the whole history."""
    return O.top_delayed_routes(silver(spark, data_dir))


TOP_DELAYED_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, transport COLLATE "binary", route COLLATE "binary") AS INT) AS rank,
       transport, route, mean_delay, observations
FROM (SELECT transport, route, avg(delay_seconds) AS mean_delay, count(*) AS observations
      FROM silver_gps
      WHERE delay_seconds IS NOT NULL AND transport IS NOT NULL AND route IS NOT NULL
      GROUP BY transport, route)
QUALIFY rank <= 10
"""


def speed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported speeds in 5 km/h bins per transport mode."""
    return O.speed_histogram(silver(spark, data_dir))


SPEED_HISTOGRAM_SQL = """
SELECT transport, CAST(floor(speed / 5) * 5 AS INT) AS bin_start, count(*) AS observations
FROM silver_gps WHERE speed IS NOT NULL GROUP BY ALL
"""


def speeding_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations reporting a speed above 50 km/h."""
    return O.speeding_events(silver(spark, data_dir))


SPEEDING_EVENTS_SQL = """
SELECT message_id, line_no, vehicle_number, transport, route, timestamp, speed
FROM silver_gps WHERE speed > 50
"""


def headway_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, range and deviation of the reported gaps to the vehicle ahead, per route."""
    return O.headway_stats(silver(spark, data_dir))


HEADWAY_STATS_SQL = """
SELECT transport, route, count(*) AS gaps, avg(interval_before) AS mean_gap,
       min(interval_before) AS min_gap, max(interval_before) AS max_gap,
       stddev_samp(interval_before) AS stddev_gap
FROM silver_gps WHERE interval_before IS NOT NULL GROUP BY ALL
"""


def transport_route_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and vehicles per route, per transport mode and in total."""
    return O.transport_route_rollup(silver(spark, data_dir))


TRANSPORT_ROUTE_ROLLUP_SQL = """
SELECT CAST(CASE grouping(transport, route) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INT) AS level,
       transport, route, count(*) AS observations, count(DISTINCT vehicle_number) AS vehicles
FROM silver_gps GROUP BY ROLLUP (transport, route)
"""


def destination_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The destination texts each route direction shows, with counts, to check the text repair."""
    return O.destination_names(silver(spark, data_dir))


DESTINATION_NAMES_SQL = """
SELECT transport, route, direction_type, direction_name, count(*) AS observations
FROM silver_gps GROUP BY ALL
"""


def route_service_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last observation and vehicles per route and local service day."""
    return O.route_service_span(silver(spark, data_dir))


ROUTE_SERVICE_SPAN_SQL = """
SELECT transport, route, CAST(timezone('Europe/Vilnius', timestamp) AS DATE) AS service_date,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(DISTINCT vehicle_number) AS vehicles
FROM silver_gps GROUP BY ALL
"""


def global_speed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sum of all reported speeds, a distributed-aggregate check."""
    return O.global_speed_sum(silver(spark, data_dir))


GLOBAL_SPEED_SUM_SQL = """
SELECT CAST(sum(speed) AS BIGINT) AS total_speed, count(*) AS rows, count(speed) AS speed_rows FROM silver_gps
"""


def preview_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten silver rows in a repeatable order, the smoke query."""
    return O.preview(silver(spark, data_dir))


PREVIEW_SILVER_SQL = """
SELECT transport, route, trip_id, vehicle_number, longitude, latitude, speed, azimuth, trip_start_minutes,
       delay_seconds, measurement_time, vehicle_type, direction_type, direction_name, gtfs_trip_id,
       interval_before, interval_after, timestamp
FROM silver_gps
ORDER BY gtfs_trip_id COLLATE "binary" ASC NULLS LAST, message_id COLLATE "binary", line_no
LIMIT 10
"""


def dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver without repeated observations from re-sent snapshots or duplicated lines."""
    return O.dedup_observations(silver(spark, data_dir))


DEDUP_OBSERVATIONS_SQL = """
SELECT DISTINCT transport, route, trip_id, vehicle_number, longitude, latitude, speed, azimuth,
       trip_start_minutes, delay_seconds, measurement_time, vehicle_type, direction_type, direction_name,
       gtfs_trip_id, interval_before, interval_after, timestamp
FROM silver_gps
"""


def snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per refined message: rows and the kinds of missing or suspicious values."""
    return O.snapshot_quality(silver(spark, data_dir))


SNAPSHOT_QUALITY_SQL = """
WITH d AS (
  SELECT message_id, transport, route, trip_id, vehicle_number, longitude, latitude, speed, azimuth,
         trip_start_minutes, delay_seconds, measurement_time, vehicle_type, direction_type, direction_name,
         gtfs_trip_id, interval_before, interval_after, timestamp, count(*) AS n
  FROM silver_gps GROUP BY ALL)
SELECT message_id, min(timestamp) AS timestamp, sum(n)::BIGINT AS lines,
       coalesce(sum(n) FILTER (WHERE vehicle_number IS NULL), 0)::BIGINT AS null_vehicle,
       coalesce(sum(n) FILTER (WHERE speed IS NULL), 0)::BIGINT AS null_speed,
       coalesce(sum(n) FILTER (WHERE delay_seconds IS NULL), 0)::BIGINT AS null_delay,
       coalesce(sum(n) FILTER (WHERE longitude = 0 AND latitude = 0), 0)::BIGINT AS zero_position,
       coalesce(sum(n) FILTER (WHERE direction_name = ''), 0)::BIGINT AS empty_name,
       (sum(n) - count(*))::BIGINT AS repeated_lines
FROM d GROUP BY message_id
"""


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver version: rows and how long they took from snapshot to commit."""
    return O.ingest_latency(silver(spark, data_dir))


INGEST_LATENCY_SQL = """
SELECT batch_id, count(*) AS rows,
       min(epoch_us(committed_at) - epoch_us(timestamp)) / 1e6 AS min_latency,
       max(epoch_us(committed_at) - epoch_us(timestamp)) / 1e6 AS max_latency,
       avg(epoch_us(committed_at) - epoch_us(timestamp)) / 1e6 AS mean_latency
FROM silver_gps GROUP BY batch_id
"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty longest gaps between consecutive snapshots, to spot outages."""
    return S.feed_gaps(silver(spark, data_dir))


FEED_GAPS_SQL = """
WITH t AS (SELECT DISTINCT timestamp FROM silver_gps WHERE timestamp IS NOT NULL),
g AS (SELECT lag(timestamp) OVER (ORDER BY timestamp) AS gap_start, timestamp AS gap_end FROM t)
SELECT CAST(row_number() OVER (ORDER BY epoch(gap_end) - epoch(gap_start) DESC, gap_start) AS INT) AS rank,
       gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM g WHERE gap_start IS NOT NULL
QUALIFY rank <= 20
"""


def vehicle_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's activity sessions, split by 30 minutes without an observation."""
    return S.vehicle_activity_sessions(silver(spark, data_dir))


VEHICLE_ACTIVITY_SESSIONS_SQL = """
WITH t AS (SELECT vehicle_number, timestamp, count(*) AS n FROM silver_gps
           WHERE vehicle_number IS NOT NULL GROUP BY ALL),
f AS (SELECT *, CASE WHEN lag(timestamp) OVER w IS NULL
                      OR epoch(timestamp) - epoch(lag(timestamp) OVER w) > 1800 THEN 1 ELSE 0 END AS s
      FROM t WINDOW w AS (PARTITION BY vehicle_number ORDER BY timestamp)),
g AS (SELECT *, sum(s) OVER (PARTITION BY vehicle_number ORDER BY timestamp) AS sid FROM f)
SELECT vehicle_number, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS snapshots, sum(n)::BIGINT AS observations
FROM g GROUP BY vehicle_number, sid
"""


def stop_dwell_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a vehicle stood still across consecutive snapshots."""
    return S.stop_dwell_sessions(silver(spark, data_dir))


STOP_DWELL_SESSIONS_SQL = """
WITH o AS (SELECT vehicle_number, timestamp,
                  count(*) FILTER (WHERE speed = 0) > 0 AND count(*) FILTER (WHERE speed <> 0) = 0 AS standing,
                  min(longitude) AS longitude, min(latitude) AS latitude
           FROM silver_gps WHERE vehicle_number IS NOT NULL GROUP BY ALL),
f AS (SELECT *, CASE WHEN standing AND coalesce(NOT lag(standing) OVER w, true) THEN 1 ELSE 0 END AS s
      FROM o WINDOW w AS (PARTITION BY vehicle_number ORDER BY timestamp)),
g AS (SELECT *, sum(s) OVER (PARTITION BY vehicle_number ORDER BY timestamp) AS rid FROM f)
SELECT vehicle_number, min(timestamp) AS dwell_start, max(timestamp) AS dwell_end, count(*) AS snapshots,
       arg_min_null(longitude, timestamp) AS longitude, arg_min_null(latitude, timestamp) AS latitude
FROM g WHERE standing GROUP BY vehicle_number, rid
"""

"""Jobs over the map's point table and the positions built from silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import drift
from transitlake.operators import positions as Pos
from transitlake.plans.observations import silver
from transitlake.session import new_run_dir, use_utc
from transitlake.sources import jdbc
from transitlake.sources.tables import read_table
from transitlake.streaming.lake import new_lake


def map_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map database's point table, as a batch."""
    use_utc(spark)
    return read_table(spark, data_dir, "map_positions")


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored map point with its vehicle, time and plain x/y coordinates."""
    return Pos.map_points(map_positions(spark, data_dir))


_PARSED_POINTS = """
SELECT id, vehicle_id, timestamp,
       CASE WHEN g.x IS NOT NULL AND g.y IS NOT NULL AND g.srid IS NOT NULL THEN g END AS geometry,
       CASE WHEN g.x IS NOT NULL AND g.y IS NOT NULL AND g.srid IS NOT NULL THEN g.x END AS x,
       CASE WHEN g.x IS NOT NULL AND g.y IS NOT NULL AND g.srid IS NOT NULL THEN g.y END AS y
FROM (SELECT *, {'x': TRY_CAST(regexp_extract(geometry, '^SRID=(-?[0-9]+);POINT\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)$', 2) AS DOUBLE),
                 'y': TRY_CAST(regexp_extract(geometry, '^SRID=(-?[0-9]+);POINT\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)$', 3) AS DOUBLE),
                 'srid': TRY_CAST(regexp_extract(geometry, '^SRID=(-?[0-9]+);POINT\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)$', 1) AS INTEGER)} AS g
      FROM map_positions)
"""

MAP_POINTS_SQL = _PARSED_POINTS

POINTS_IN_VIEWPORT_SQL = f"SELECT * FROM ({_PARSED_POINTS}) WHERE x BETWEEN 25.19 AND 25.37 AND y BETWEEN 54.65 AND 54.72"

SPATIALLY_CLUSTERED_POSITIONS_SQL = f"""
SELECT id, vehicle_id, timestamp, x, y, CAST(floor(x / 0.01) AS BIGINT) AS cell_x, CAST(floor(y / 0.01) AS BIGINT) AS cell_y
FROM ({_PARSED_POINTS})
"""


def points_in_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points inside the map's opening view, from the stored layout by place: files and row groups outside are skipped."""
    path = new_run_dir(spark, "viewport")
    Pos.write_spatially_clustered(map_points(spark, data_dir), path)
    return Pos.points_in_viewport(spark.read.parquet(path)).select("id", "vehicle_id", "timestamp", "geometry", "x", "y")


def latest_position_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's most recent map point, the state a live map shows."""
    return Pos.latest_position_per_vehicle(map_points(spark, data_dir))


LATEST_POSITION_PER_VEHICLE_SQL = """
SELECT vehicle_id, arg_max_null(id, (timestamp, id)) AS id, max(timestamp) AS timestamp,
       arg_max_null(TRY_CAST(regexp_extract(geometry, '^SRID=(-?[0-9]+);POINT\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)$', 2) AS DOUBLE), (timestamp, id)) AS x,
       arg_max_null(TRY_CAST(regexp_extract(geometry, '^SRID=(-?[0-9]+);POINT\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)$', 3) AS DOUBLE), (timestamp, id)) AS y
FROM map_positions GROUP BY vehicle_id
"""


def positions_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map table without points inserted twice, keeping the first insert."""
    return Pos.positions_dedup(map_positions(spark, data_dir))


POSITIONS_DEDUP_SQL = """
SELECT min(id) AS id, vehicle_id, timestamp, speed, route_id, azimuth, geometry
FROM map_positions GROUP BY vehicle_id, timestamp, speed, route_id, azimuth, geometry
"""


def vehicles_missing_from_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles seen in the refined feed but not on the map, and the reverse."""
    return Pos.vehicles_missing_from_map(silver(spark, data_dir), map_positions(spark, data_dir))


VEHICLES_MISSING_FROM_MAP_SQL = """
SELECT vehicle_number AS vehicle, 'silver_only' AS side FROM silver_gps WHERE vehicle_number IS NOT NULL
EXCEPT SELECT vehicle_id, 'silver_only' FROM map_positions
UNION ALL
(SELECT vehicle_id AS vehicle, 'map_only' AS side FROM map_positions WHERE vehicle_id IS NOT NULL
 EXCEPT SELECT vehicle_number, 'map_only' FROM silver_gps)
"""


def build_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions built from silver, stored laid out by grid cell and read back.

    The rows that break the table's constraints are reported in a table beside
    it, named as its folder with ``_violations`` at the end.
    """
    positions = Pos.build_positions(silver(spark, data_dir))
    path = new_run_dir(spark, "positions")
    as_points = positions.withColumn("x", F.col("geometry.x")).withColumn("y", F.col("geometry.y"))
    Pos.write_spatially_clustered(as_points, path)
    stored = spark.read.parquet(path).select(*positions.columns)
    Pos.check_position_constraints(stored).write.parquet(f"{path}_violations")
    return stored


BUILD_POSITIONS_SQL = """
SELECT message_id || '-' || CAST(line_no AS VARCHAR) AS id, vehicle_number AS vehicle_id, timestamp, speed,
       CASE WHEN regexp_full_match(route, '[0-9]+') THEN TRY_CAST(route AS INTEGER) END AS route_id, azimuth,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
            THEN {'x': CAST(longitude AS DOUBLE), 'y': CAST(latitude AS DOUBLE), 'srid': 4326} END AS geometry
FROM silver_gps
"""


def check_position_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions built from silver that break NOT NULL or primary-key rules."""
    return Pos.check_position_constraints(Pos.build_positions(silver(spark, data_dir)))


CHECK_POSITION_CONSTRAINTS_SQL = """
WITH p AS (
  SELECT message_id || '-' || CAST(line_no AS VARCHAR) AS id, vehicle_number AS vehicle_id, timestamp,
         longitude IS NULL OR latitude IS NULL AS geometry_missing
  FROM silver_gps),
k AS (
  SELECT id, count(*) AS n, count(*) FILTER (WHERE vehicle_id IS NULL) AS nv,
         count(*) FILTER (WHERE timestamp IS NULL) AS nt, count(*) FILTER (WHERE geometry_missing) AS ng
  FROM p GROUP BY id)
SELECT id, 'null_vehicle_id' AS violation, nv AS occurrences FROM k WHERE nv > 0
UNION ALL SELECT id, 'null_timestamp', nt FROM k WHERE nt > 0
UNION ALL SELECT id, 'null_geometry', ng FROM k WHERE ng > 0
UNION ALL SELECT id, 'duplicate_id', n FROM k WHERE n > 1
"""


def make_points_ewkt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observation's position as EWKT text for the spatial database."""
    return Pos.points_as_ewkt(silver(spark, data_dir))


MAKE_POINTS_EWKT_SQL = """
SELECT message_id, line_no,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
            THEN 'SRID=4326;POINT(' || CAST(CAST(longitude AS DOUBLE) AS DECIMAL(18, 6)) || ' '
                 || CAST(CAST(latitude AS DOUBLE) AS DECIMAL(18, 6)) || ')' END AS ewkt
FROM silver_gps
"""


def spatially_clustered_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map points stored laid out by grid cell, read back with their cells."""
    path = new_run_dir(spark, "clustered_positions")
    Pos.write_spatially_clustered(map_points(spark, data_dir), path)
    return spark.read.parquet(path).select("id", "vehicle_id", "timestamp", "x", "y", "cell_x", "cell_y")


SPLIT_READS = 8


def scan_positions_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole positions table read as parallel id ranges.

    The relational database is not reachable here, so its Parquet copy stands
    in; ``read_positions_jdbc`` is the same split against the database.
    """
    return jdbc.read_positions_split(map_positions(spark, data_dir), SPLIT_READS)


SCAN_POSITIONS_SPLIT_SQL = "SELECT * FROM map_positions"

COPY_READS = 16


def copy_positions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positions table copied into the lake through range reads of equal size: keys and rows of each read."""
    positions = map_positions(spark, data_dir)
    cuts = jdbc.key_cuts(positions, "id", COPY_READS)
    table = jdbc.copy_table(spark, jdbc.read_ranges(positions, cuts), new_lake(spark, "positions_copy"), "map_positions")
    return jdbc.read_summary(spark.table(table), cuts)


def map_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each stored map point lies from its vehicle's latest earlier observation."""
    return drift.map_drift(map_points(spark, data_dir), silver(spark, data_dir))


MAP_DRIFT_SQL = f"""
WITH p AS (SELECT id, vehicle_id, timestamp AT TIME ZONE 'UTC' AS t, x, y FROM ({_PARSED_POINTS})),
s AS (SELECT vehicle_number, timestamp, longitude::DOUBLE AS lon, latitude::DOUBLE AS lat FROM silver_gps
      WHERE vehicle_number IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)),
a AS (SELECT p.id, max(s.timestamp) AS at FROM p JOIN s ON s.vehicle_number = p.vehicle_id
      AND s.timestamp BETWEEN p.t - INTERVAL 10 MINUTE AND p.t GROUP BY p.id)
SELECT p.id, p.vehicle_id, any_value(a.at) AS observed_at,
       min(CASE WHEN NOT (x = 0 AND y = 0) THEN 2 * 6371008.8 * asin(sqrt(pow(sin(radians(lat - y) / 2), 2)
           + cos(radians(lat)) * cos(radians(y)) * pow(sin(radians(lon - x) / 2), 2))) END) AS drift_m
FROM p LEFT JOIN a USING (id) LEFT JOIN s ON s.vehicle_number = p.vehicle_id AND s.timestamp = a.at
GROUP BY p.id, p.vehicle_id
"""

"""Jobs over observation positions: grid maps, nearest vehicles, bunching, stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import clusters as C
from transitlake.operators import service_area, shapes
from transitlake.operators import spatial as G
from transitlake.plans.observations import silver

_HAVERSINE = """2 * 6371008.8 * asin(sqrt((
    pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"""


def grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and vehicles per 0.01-degree grid cell and UTC hour."""
    return G.grid_density(silver(spark, data_dir))


GRID_DENSITY_SQL = """
SELECT CAST(floor(CAST(longitude AS DOUBLE) / 0.01) AS BIGINT) AS cell_x,
       CAST(floor(CAST(latitude AS DOUBLE) / 0.01) AS BIGINT) AS cell_y,
       date_trunc('hour', timestamp) AS hour, count(*) AS observations, count(DISTINCT vehicle_number) AS vehicles
FROM silver_gps
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)
GROUP BY ALL
"""


def speed_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reported speed per grid cell over all time, a congestion map."""
    return G.speed_by_grid(silver(spark, data_dir))


SPEED_BY_GRID_SQL = """
SELECT CAST(floor(CAST(longitude AS DOUBLE) / 0.01) AS BIGINT) AS cell_x,
       CAST(floor(CAST(latitude AS DOUBLE) / 0.01) AS BIGINT) AS cell_y,
       count(*) AS speed_rows, avg(speed) AS mean_speed
FROM silver_gps
WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)
  AND speed IS NOT NULL
GROUP BY ALL
"""


def off_map_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with a missing, zero or out-of-region position."""
    return G.off_map_observations(silver(spark, data_dir))


OFF_MAP_OBSERVATIONS_SQL = """
SELECT message_id, line_no, vehicle_number, longitude, latitude,
       CASE WHEN longitude IS NULL OR latitude IS NULL THEN 'missing'
            WHEN longitude = 0 AND latitude = 0 THEN 'zero' ELSE 'outside' END AS reason
FROM silver_gps
WHERE longitude IS NULL OR latitude IS NULL
   OR NOT (longitude BETWEEN 24.9 AND 25.7) OR NOT (latitude BETWEEN 54.5 AND 54.9)
"""


def nearest_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot, the five vehicles nearest to the city centre."""
    return G.nearest_vehicles(silver(spark, data_dir))


NEAREST_VEHICLES_SQL = """
WITH d AS (
  SELECT timestamp, vehicle_number,
         min(""" + _HAVERSINE.format(lat1="54.6872", lon1="25.2797",
                                      lat2="CAST(latitude AS DOUBLE)", lon2="CAST(longitude AS DOUBLE)") + """) AS distance_m
  FROM silver_gps
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)
    AND vehicle_number IS NOT NULL
  GROUP BY ALL)
SELECT timestamp, CAST(row_number() OVER (PARTITION BY timestamp ORDER BY distance_m, vehicle_number) AS INT) AS rank,
       vehicle_number, distance_m
FROM d QUALIFY rank <= 5
"""


def bunching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of the same route and direction within 150 m in the same snapshot."""
    return G.bunching_pairs(silver(spark, data_dir))


BUNCHING_PAIRS_SQL = """
WITH p AS (
  SELECT DISTINCT timestamp, transport, route, direction_type, vehicle_number,
         CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat
  FROM silver_gps
  WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)
    AND vehicle_number IS NOT NULL AND transport IS NOT NULL AND route IS NOT NULL AND direction_type IS NOT NULL)
SELECT a.timestamp, a.transport, a.route, a.direction_type, a.vehicle_number AS vehicle_a,
       b.vehicle_number AS vehicle_b,
       min(""" + _HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon") + """) AS distance_m
FROM p a JOIN p b USING (timestamp, transport, route, direction_type)
WHERE a.vehicle_number < b.vehicle_number
GROUP BY ALL
HAVING min(""" + _HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon") + """) <= 150
"""


# Connected components by recursion over all linked point pairs: fine as a check on small tables.
STOP_POINTS = """
WITH RECURSIVE
rows AS (SELECT CAST(longitude AS DOUBLE) AS lon, CAST(latitude AS DOUBLE) AS lat, vehicle_number FROM silver_gps
         WHERE speed = 0 AND longitude IS NOT NULL AND latitude IS NOT NULL AND NOT (longitude = 0 AND latitude = 0)),
n AS (SELECT row_number() OVER (ORDER BY lon, lat) AS id, lon, lat FROM (SELECT DISTINCT lon, lat FROM rows)),
e AS (SELECT a.id AS src, b.id AS dst FROM n a JOIN n b
        ON b.lat BETWEEN a.lat - 0.0003 AND a.lat + 0.0003 AND b.lon BETWEEN a.lon - 0.0006 AND a.lon + 0.0006
      WHERE 2 * 6371008.8 * asin(sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2))) <= 25),
r(id, label) AS (SELECT id, id FROM n UNION SELECT e.dst, r.label FROM r JOIN e ON e.src = r.id),
comp AS (SELECT id, min(label) AS label FROM r GROUP BY id),
pts AS (SELECT n.lon, n.lat, comp.label FROM n JOIN comp USING (id))"""

STOP_CLUSTERS_SQL = STOP_POINTS + """,
stats AS (SELECT label, count(*) AS points, min((lon, lat)) AS anchor, avg(lon) AS center_lon, avg(lat) AS center_lat
          FROM pts GROUP BY label HAVING count(*) >= 20),
obs AS (SELECT label, count(*) AS observations, count(DISTINCT vehicle_number) AS vehicles
        FROM rows JOIN pts USING (lon, lat) GROUP BY label)
SELECT anchor[1] AS anchor_lon, anchor[2] AS anchor_lat, points, observations, vehicles, center_lon, center_lat
FROM stats JOIN obs USING (label)
"""


def stop_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop locations as clusters of standing positions linked within 25 m."""
    return C.stop_clusters(silver(spark, data_dir))


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route direction's inferred path as ordered vertices and a WKT line."""
    return shapes.route_shapes(silver(spark, data_dir))


def route_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest convex shape around all positions of each route, and its size."""
    return service_area.route_service_area(silver(spark, data_dir))

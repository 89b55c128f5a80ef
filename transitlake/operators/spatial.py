"""Spatial analytics over observations: grid maps, nearest vehicles, bunching.

Pairs of nearby vehicles are found with a grid equi-join: each point is keyed
by a cell twice as wide as the search distance and matched only against the
cells within that distance, so the join emits candidate pairs in proportion to
the real close pairs instead of all pairs of a route.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geo import (
    CITY_CENTRE,
    CITY_REGION,
    GRID_CELL_DEG,
    grid_cell,
    has_fix,
    haversine_m,
    in_box,
    lat_reach_deg,
    lon_cell_deg,
)
from transitlake.functions.localtime import utc_hour

BUNCHING_DISTANCE_M = 150.0
NEAREST_K = 5


def _located(silver: DataFrame) -> DataFrame:
    return silver.where(has_fix(F.col("longitude"), F.col("latitude")))


def grid_density(silver: DataFrame, cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """Observations and distinct vehicles per grid cell and UTC hour."""
    pts = _located(silver)
    return pts.groupBy(
        grid_cell(F.col("longitude"), cell_deg).alias("cell_x"),
        grid_cell(F.col("latitude"), cell_deg).alias("cell_y"),
        utc_hour(F.col("timestamp")).alias("hour"),
    ).agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("vehicle_number").alias("vehicles"))


def speed_by_grid(silver: DataFrame, cell_deg: float = GRID_CELL_DEG) -> DataFrame:
    """Mean reported speed per grid cell over all time."""
    pts = _located(silver).where(F.col("speed").isNotNull())
    return pts.groupBy(
        grid_cell(F.col("longitude"), cell_deg).alias("cell_x"),
        grid_cell(F.col("latitude"), cell_deg).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("speed_rows"), F.avg("speed").alias("mean_speed"))


def off_map_observations(silver: DataFrame, region: tuple[float, float, float, float] = CITY_REGION) -> DataFrame:
    """Observations with a missing position, no fix (0, 0) or a position outside the region."""
    lon, lat = F.col("longitude"), F.col("latitude")
    missing = lon.isNull() | lat.isNull()
    reason = (
        F.when(missing, F.lit("missing"))
        .when((lon == 0) & (lat == 0), F.lit("zero"))
        .when(~in_box(lon, lat, region), F.lit("outside"))
    )
    return (
        silver.select("message_id", "line_no", "vehicle_number", "longitude", "latitude", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def nearest_vehicles(silver: DataFrame, k: int = NEAREST_K, centre: tuple[float, float] = CITY_CENTRE) -> DataFrame:
    """Per snapshot, the ``k`` vehicles nearest to the centre point.

    A window per snapshot holds at most one row per vehicle in service.
    """
    lat0, lon0 = centre
    pts = _located(silver).where(F.col("vehicle_number").isNotNull())
    dist = haversine_m(F.lit(lat0), F.lit(lon0), F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    per_vehicle = pts.groupBy("timestamp", "vehicle_number").agg(F.min(dist).alias("distance_m"))
    w = Window.partitionBy("timestamp").orderBy(F.col("distance_m"), F.col("vehicle_number"))
    ranked = per_vehicle.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("timestamp", F.col("rank").cast("int").alias("rank"), "vehicle_number", "distance_m")


def close_pairs(points: DataFrame, group_cols: list[str], id_col: str, distance_m: float) -> DataFrame:
    """Pairs of distinct ids of the same group whose points lie within ``distance_m``.

    ``points`` has ``group_cols``, ``id_col`` and DOUBLE ``lon``, ``lat``.  Output:
    ``group_cols``, ``id_a < id_b`` and the smallest distance between their points.
    Cells are twice as wide and high as the distance, each latitude row's by its own
    latitudes (``lon_cell_deg``).  A point meets its own cell and those cells to the
    right and in the row above that lie within the distance, so each pair meets once
    and most points are copied to few cells.
    """
    # A little more than the distance, so that rounding parts no pair.
    reach_m = distance_m * 1.000001
    reach_lat = lat_reach_deg(reach_m)
    height = 2 * reach_lat
    lon, lat, reach_lon = F.col("lon"), F.col("lat"), F.col("reach_lon")
    row = lambda lat: F.floor(lat / height)
    column = lambda lon: F.floor(lon / (2 * reach_lon))
    above = F.col("cy") > row(lat)
    leftmost = F.when(above, lon - reach_lon).otherwise(lon)
    cells = (
        points.select(*group_cols, id_col, "lon", "lat", F.explode(F.sequence(row(lat), row(lat + reach_lat))).alias("cy"))
        .withColumn("reach_lon", lon_cell_deg(reach_m, F.col("cy"), height))
        .select("*", F.explode(F.sequence(column(leftmost), column(lon + reach_lon))).alias("cx"))
        .withColumn("own", ~above & (F.col("cx") == column(lon)))
    )
    side = lambda s: [*group_cols, "cx", "cy", F.col(id_col).alias(f"id_{s}"), F.col("lon").alias(f"lon_{s}"), F.col("lat").alias(f"lat_{s}")]
    # Both sides grow with the data: a shuffled sort-merge join, never a broadcast.
    joined = cells.select(*side("a"), "own").join(cells.where("own").select(*side("b")).hint("merge"), on=[*group_cols, "cx", "cy"])
    # Two points of one cell meet twice; the meeting in order of their ids counts.
    id_a, id_b = F.col("id_a"), F.col("id_b")
    joined = joined.where((id_a < id_b) | (~F.col("own") & (id_a > id_b)))
    dist = haversine_m(F.col("lat_a"), F.col("lon_a"), F.col("lat_b"), F.col("lon_b"))
    close = joined.select(*group_cols, F.least(id_a, id_b).alias("id_a"), F.greatest(id_a, id_b).alias("id_b"), dist.alias("distance_m")).where(F.col("distance_m") <= distance_m)
    return close.groupBy(*group_cols, "id_a", "id_b").agg(F.min("distance_m").alias("distance_m"))


def bunching_pairs(silver: DataFrame, distance_m: float = BUNCHING_DISTANCE_M) -> DataFrame:
    """Vehicles of the same route and direction within ``distance_m`` in the same snapshot.

    Points are de-duplicated first (map-side), so re-sent snapshots cannot
    multiply the candidate pairs of the join.
    """
    group_cols = ["timestamp", "transport", "route", "direction_type"]
    pts = (
        _located(silver)
        .where(F.col("vehicle_number").isNotNull() & F.col("transport").isNotNull()
               & F.col("route").isNotNull() & F.col("direction_type").isNotNull())
        .select(*group_cols, "vehicle_number",
                F.col("longitude").cast("double").alias("lon"), F.col("latitude").cast("double").alias("lat"))
        .distinct()
    )
    pairs = close_pairs(pts, group_cols, "vehicle_number", distance_m)
    return pairs.select(
        *group_cols, F.col("id_a").alias("vehicle_a"), F.col("id_b").alias("vehicle_b"), "distance_m"
    )

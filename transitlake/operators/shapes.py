"""Route shapes inferred from the noisy positions of a route's vehicles.

Each observation carries its trip progress: the seconds from the trip's
scheduled start to the GPS fix.  Positions are snapped to cells of about 50 m per
route direction; a cell with enough observations becomes a vertex at the
mean of its positions, and vertices are ordered by their median progress.
Per route direction the vertex count is bounded by route length over cell
size, so collecting the ordered path is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.geo import has_fix, haversine_m, lat_reach_deg, lon_cell_deg
from transitlake.functions.localtime import DAY_S

VERTEX_SPACING_M = 50.0
# Cells with less than this share of the observations of the route's typical cell are stray fixes.
MIN_SHARE = 0.2
ROUTE_KEYS = ["transport", "route", "direction_type"]


def trip_progress(silver: DataFrame) -> DataFrame:
    """Located observations with ``progress``: seconds from their trip's start to their fix.

    Both times are local seconds of the day, so a trip crossing midnight is
    taken modulo a day.
    """
    rows = silver.where(
        has_fix(F.col("longitude"), F.col("latitude"))
        & F.col("transport").isNotNull() & F.col("route").isNotNull() & F.col("direction_type").isNotNull()
    )
    progress = F.pmod(F.col("measurement_time") - F.col("trip_start_minutes").cast("bigint") * 60, F.lit(DAY_S))
    return rows.select(
        *ROUTE_KEYS, F.col("longitude").cast("double").alias("lon"), F.col("latitude").cast("double").alias("lat"),
        progress.cast("double").alias("progress"),
    ).where(F.col("progress").isNotNull())


def route_shapes(silver: DataFrame, spacing_m: float = VERTEX_SPACING_M, min_share: float = MIN_SHARE) -> DataFrame:
    """One ordered path per route direction, with its vertex count and length."""
    dlat = lat_reach_deg(spacing_m)
    row = F.floor(F.col("lat") / dlat)
    pts = trip_progress(silver)
    cells = pts.groupBy(
        *ROUTE_KEYS, F.floor(F.col("lon") / lon_cell_deg(spacing_m, row, dlat)).alias("cx"), row.alias("cy")
    ).agg(
        F.count(F.lit(1)).alias("support"),
        F.avg("lon").alias("lon"),
        F.avg("lat").alias("lat"),
        F.percentile_approx("progress", 0.5, 1000).alias("progress"),
    )
    typical = cells.groupBy(*ROUTE_KEYS).agg(F.percentile_approx("support", 0.5, 10_000).alias("typical"))
    cells = cells.join(typical, ROUTE_KEYS).where(F.col("support") >= min_share * F.col("typical")).drop("typical")
    order = Window.partitionBy(*ROUTE_KEYS).orderBy("progress", "cx", "cy")
    vertices = cells.withColumn("seq", F.row_number().over(order)).withColumn(
        "step_m", haversine_m(F.lag("lat").over(order), F.lag("lon").over(order), F.col("lat"), F.col("lon"))
    )
    return vertices.groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.coalesce(F.sum("step_m"), F.lit(0.0)).alias("length_m"),
        F.sort_array(F.collect_list(F.struct(F.col("seq").cast("int").alias("seq"), "lon", "lat", "support"))).alias("path"),
    ).withColumn(
        "wkt",
        F.concat(F.lit("LINESTRING("),
                 F.array_join(F.transform("path", lambda v: F.concat_ws(" ", v["lon"].cast("string"), v["lat"].cast("string"))), ", "),
                 F.lit(")")),
    )

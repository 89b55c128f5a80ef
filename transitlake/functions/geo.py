"""Geometry expressions on WGS 84 degrees: distances, bearings, grid cells, EWKT."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6371008.8
# The map's opening centre: latitude, longitude in degrees.
CITY_CENTRE = (54.6872, 25.2797)
# Bounding box of the city region: west, south, east, north in degrees.
CITY_REGION = (24.9, 54.5, 25.7, 54.9)
# Opening view of the live map: west, south, east, north in degrees.
MAP_VIEWPORT = (25.19, 54.65, 25.37, 54.72)
# Side of a map grid cell in degrees.
GRID_CELL_DEG = 0.01

_EWKT_POINT = r"^SRID=(-?[0-9]+);POINT\(\s*(\S+)\s+(\S+)\s*\)$"


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding above 1; ``least`` would turn a null into 1, so use CASE.
    root = F.sqrt(a)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.when(root > 1.0, F.lit(1.0)).otherwise(root))


def initial_bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial great-circle bearing from point 1 to point 2, degrees in [0, 360)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlmb = F.radians(lon2) - F.radians(lon1)
    y = F.sin(dlmb) * F.cos(p2)
    x = F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dlmb)
    deg = F.degrees(F.atan2(y, x))
    return F.pmod(deg + F.lit(360.0), F.lit(360.0))


def angle_between(a: Column, b: Column) -> Column:
    """Smallest angle between two headings in degrees, 0 to 180."""
    d = F.pmod(F.abs(a - b), F.lit(360.0))
    return F.least(d, F.lit(360.0) - d)


def has_fix(lon: Column, lat: Column) -> Column:
    """Both coordinates present and not the (0, 0) the feed sends without a fix."""
    return lon.isNotNull() & lat.isNotNull() & ~((lon == 0) & (lat == 0))


def grid_cell(coord: Column, cell_deg: float = GRID_CELL_DEG) -> Column:
    """Index of the grid cell holding a coordinate (DOUBLE degrees)."""
    return F.floor(coord.cast("double") / F.lit(cell_deg)).cast("bigint")


def in_box(x: Column, y: Column, box: tuple[float, float, float, float]) -> Column:
    """Inside a west, south, east, north box, bounds inclusive; nulls are outside."""
    west, south, east, north = box
    return x.between(west, east) & y.between(south, north)


def make_point(x: Column, y: Column, srid: int = 4326) -> Column:
    """A point struct ``(x, y, srid)``; null when either coordinate is null."""
    point = F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"), F.lit(srid).alias("srid"))
    return F.when(x.isNotNull() & y.isNotNull(), point)


def ewkt_point(x: Column, y: Column, srid: int = 4326, decimals: int = 6) -> Column:
    """``SRID=4326;POINT(x y)`` with each coordinate rounded half away from zero.

    The FLOAT or DOUBLE value's exact binary value is rounded through DECIMAL,
    so the text always shows exactly ``decimals`` places.
    """
    dec = f"decimal(38,{decimals + 12})"

    def text(c: Column) -> Column:
        return F.round(c.cast("double").cast(dec), decimals).cast(f"decimal(38,{decimals})").cast("string")

    out = F.concat(F.lit(f"SRID={srid};POINT("), text(x), F.lit(" "), text(y), F.lit(")"))
    return F.when(x.isNotNull() & y.isNotNull(), out)


def parse_ewkt_point(text: Column) -> Column:
    """The point struct of ``SRID=<srid>;POINT(<x> <y>)``; null when it does not parse."""
    srid = F.regexp_extract(text, _EWKT_POINT, 1)
    x = F.regexp_extract(text, _EWKT_POINT, 2).try_cast("double")
    y = F.regexp_extract(text, _EWKT_POINT, 3).try_cast("double")
    ok = text.rlike(_EWKT_POINT) & x.isNotNull() & y.isNotNull() & srid.try_cast("int").isNotNull()
    point = F.struct(x.alias("x"), y.alias("y"), srid.try_cast("int").alias("srid"))
    return F.when(ok, point)


def lon_reach_deg(distance_m: float, max_abs_lat_deg: float) -> float:
    """Longitude span that any two points within ``distance_m`` stay inside.

    From the haversine formula, sin(dlon/2) <= sin(d/2R) / cos(lat) at the
    highest latitude involved.
    """
    c = math.cos(math.radians(min(abs(max_abs_lat_deg), 89.9)))
    s = math.sin(distance_m / (2 * EARTH_RADIUS_M)) / c
    return math.degrees(2 * math.asin(min(1.0, s)))


def lat_reach_deg(distance_m: float) -> float:
    """Latitude span that any two points within ``distance_m`` stay inside."""
    return math.degrees(distance_m / EARTH_RADIUS_M)


def lon_cell_deg(distance_m: float, row: Column, row_height_deg: float) -> Column:
    """Longitude width of the grid cells of a latitude row, from that row's own latitudes.

    Wide enough for points of this row and the next ones on either side that lie
    within ``distance_m``.
    """
    highest = F.least((F.abs(row) + 2) * row_height_deg, F.lit(89.9))
    reach = F.lit(math.sin(distance_m / (2 * EARTH_RADIUS_M))) / F.cos(F.radians(highest))
    return F.degrees(2 * F.asin(F.least(reach, F.lit(1.0))))
